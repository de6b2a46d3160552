"""Find where a text says the same words over and over, and cut the repeats.

Re-Pair compresses the words to a grammar: the pair of neighbours that occurs
most often becomes a new symbol, again and again. Every run of repeats lies
across the boundary inside some symbol, so looking for runs at one occurrence of
each symbol finds them all; its other occurrences get the same runs, moved to
where they are. A phrase that occurs a thousand times is searched once.

The texts of a batch share one grammar. Pairs whose occurrences do not touch
are replaced in one step, and once no pair occurs twice, neighbours are paired
off until each text is one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from giftlens.llm.batches import id_of, keyed_texts, ranges, slices
from giftlens.llm.words import find_words, joined, word_hashes

LEAST_LENGTH, LEAST_REPEATS = 6, 4
# Two primes and bases: stretches count as equal if they are so under both.
FIELDS = [(2147483647, 1287346511), (2147483629, 892746343)]
RESULT = "doc long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
RUN = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


class Stretches:
    """Compares stretches of a sequence of ids by their hashes."""

    def __init__(self, ids: np.ndarray):
        self.fields = []
        for prime, base in FIELDS:
            power = np.ones(1, np.int64)
            while power.size <= ids.size:
                power = np.concatenate([power, power * pow(base, power.size, prime) % prime])
            sums = np.zeros(ids.size + 1, np.int64)
            np.cumsum((ids * 2654435761 + base) % prime * power[: ids.size] % prime, out=sums[1:])
            self.fields.append((prime, power, sums % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` ids from ``a`` are those from ``b``, which is not before ``a``."""
        same = np.ones(a.size, bool)
        for prime, power, sums in self.fields:
            same &= (sums[a + n] - sums[a]) % prime * power[b - a] % prime == (sums[b + n] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many ids from ``a`` and ``b`` on are equal, or before them if ``back``; at most ``most``."""
        n, step = np.zeros(a.size, np.int64), 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = n + step
            fits = np.flatnonzero(longer <= most)
            shift = longer[fits] if back else 0
            good = fits[self.equal(a[fits] - shift, b[fits] - shift, longer[fits])]
            n[good] = longer[good]
            step //= 2
        return n


def runs_across(ids: np.ndarray, stretches: Stretches, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs inside ``low`` to ``high`` that hold the words on both sides of ``middle``: which symbol, start, end and period.

    At least half of a run, so two periods, lies on one side of ``middle``."""
    found = []
    for side in (0, 1):
        most = ((high - middle) if side else (middle - low)) // 2
        which, period = np.repeat(np.arange(low.size), most), ranges(np.ones(low.size, np.int64), most)
        # The first of two places a period apart.
        at = middle[which] - (0 if side else period)
        for offset in (-1, 0):
            same = ids[at + offset] == ids[at + offset + period]
            which, period, at = which[same], period[same], at[same]
        same = stretches.equal(at - (0 if side else period), at + (period if side else 0), period)
        which, period, at = which[same], period[same], at[same]
        start = at - stretches.common(at, at + period, at - low[which], back=True)
        end = at + period + stretches.common(at, at + period, high[which] - at - period)
        long = end - start >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * period)
        found.append([x[long] for x in (which, start, end, period)])
    which, start, end, period = (np.concatenate(x) for x in zip(*found, strict=True))
    # A run with a period also has its multiples: the smallest counts.
    order = np.lexsort((period, end, start, which))
    which, start, end, period = (x[order] for x in (which, start, end, period))
    first = np.ones(which.size, bool)
    first[1:] = (np.diff(which) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return which[first], start[first], end[first], period[first]


def chosen_pairs(at: np.ndarray, pairs: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those that rank higher than both pairs they touch.

    ``at`` is where they begin. Where one symbol stands many times in a row, every second pair is taken."""
    apart = np.ones(at.size + 1, bool)
    apart[1:-1] = np.diff(at) != 1
    first = apart[:-1].copy()
    first[1:] |= np.diff(pairs) != 0
    starts = np.flatnonzero(first)
    own, ends = rank[starts], np.append(starts[1:], at.size)
    before = np.where(apart[starts], 0, np.append(0, own[:-1]))
    after = np.where(apart[ends], 0, np.append(own[1:], 0))
    block = np.cumsum(first) - 1
    return ((own > before) & (own > after))[block] & ((np.arange(at.size) - starts[block]) % 2 == 0)


def grammar(ids: np.ndarray, text_ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair ``ids``. For each step the occurrences of its new symbols: the number of the symbol, start, middle and end.

    ``text_ends`` are where texts end; no symbol goes over one."""
    symbols, start = ids, np.arange(ids.size)
    end = start + 1
    last = np.zeros(ids.size, bool)
    last[text_ends[text_ends > 0] - 1] = True
    new = int(ids.max(initial=0)) + 1
    # Pairs that may occur twice. One that doesn't will not later, unless its symbols change.
    unsure = ~last
    while True:
        at = np.flatnonzero(unsure)
        pairs = symbols[at] << 32 | symbols[np.minimum(at + 1, symbols.size - 1)]
        _, inverse, count = np.unique(pairs, return_inverse=True, return_counts=True)
        again = count[inverse] > 1
        if not again.any():
            break
        unsure[at[~again]] = False
        at, number = at[again], inverse[again]
        # Most frequent first; ties in an order that is the same everywhere but not that of the text.
        rank = (count[number] << 32) + (number * 2654435761 & 0xFFFFFFFF)
        take = chosen_pairs(at, number, rank)
        take, number = at[take], number[take]
        yield number, start[take], end[take], end[take + 1]
        symbols = symbols.copy()
        symbols[take] = new + number
        new += count.size
        end[take], last[take] = end[take + 1], last[take + 1]
        unsure[take] = True
        unsure[take[take > 0] - 1] = True
        stay = np.ones(symbols.size, bool)
        stay[take + 1] = False
        symbols, start, end, last, unsure = (x[stay] for x in (symbols, start, end, last, unsure))
        unsure &= ~last
    while not last.all():
        first = np.flatnonzero(np.append(True, last[:-1]))
        place = np.arange(last.size) - np.repeat(first, np.diff(np.append(first, last.size)))
        take = np.flatnonzero(~last & (place % 2 == 0))
        yield np.arange(take.size), start[take], end[take], end[take + 1]
        end[take], last[take] = end[take + 1], last[take + 1]
        stay = np.ones(last.size, bool)
        stay[take + 1] = False
        start, end, last = start[stay], end[stay], last[stay]


def find_runs(ids: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and period of every run of ``ids`` that no neighbour extends, by start and then period."""
    stretches, parts = Stretches(ids), [np.empty((3, 0), np.int64)]
    for number, low, middle, high in grammar(ids, text_ends):
        big = np.flatnonzero(high - low >= LEAST_LENGTH)
        if not big.size:
            continue
        symbols, one = np.unique(number[big], return_index=True)
        one = big[one]
        which, start, end, period = runs_across(ids, stretches, low[one], middle[one], high[one])
        if not which.size:
            continue
        # All places where these symbols occur.
        order = big[np.argsort(number[big], kind="stable")]
        first = np.searchsorted(number[order], symbols[which])
        n = np.searchsorted(number[order], symbols[which], side="right") - first
        shift = low[order[ranges(first, n)]] - np.repeat(low[one[which]], n)
        parts.append(np.stack([np.repeat(start, n) + shift, np.repeat(end, n) + shift, np.repeat(period, n)]))
    start, end, period = np.concatenate(parts, axis=1)
    # Parts of one run have its period and overlap by more than that.
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    width = ids.size + 1
    reach = np.maximum.accumulate(period * width + end) - period * width
    begins = np.ones(start.size, bool)
    begins[1:] = (np.diff(period) != 0) | (start[1:] > reach[:-1] - period[1:])
    first = np.flatnonzero(begins)
    if first.size:
        start, end, period = start[first], np.maximum.reduceat(end, first), period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        _, ids = np.unique(word_hashes(words), return_inverse=True)
        start, end, period = find_runs(ids.astype(np.int64), words.at[1:])
        # +1 where the words to drop begin, -1 after them.
        change = np.zeros(ids.size + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        keep = np.cumsum(change[:-1]) == 0
        at = np.searchsorted(start, words.at)
        text_start = np.repeat(words.at[:-1], np.diff(at))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - text_start, end - start, period)], fields=list(RUN.value_type))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(np.diff(words.at)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs), joined(words, keep)],
            names=["doc", "n_words", "runs", "text"],
        )


def without_repeated_phrases(documents: DataFrame) -> DataFrame:
    """The text of each row of ``documents`` with phrases that follow themselves reduced to one.

    A run is a stretch of at least LEAST_LENGTH words in which each word equals the one ``period`` words before it, at
    least LEAST_REPEATS periods long, with the smallest such period, and as long
    as it can be. Returns ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length``
    in words, and ``period``, by start and then period) and ``text``: the words
    that are in no run, or in the first period of each run they are in, joined by one space.

    Words are runs of anything but ASCII white space. NULL texts have none; rows
    are independent, so repeated rows and ids give repeated results. Other
    columns are ignored.
    """
    found = keyed_texts(documents).select("doc", "text").mapInArrow(collapse, RESULT)
    return found.select(id_of().alias("doc_id"), "n_words", "runs", "text")
