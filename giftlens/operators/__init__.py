"""DataFrame operators: each takes the CRM DataFrames and returns a lazy
DataFrame. None of them triggers a Spark job unless its docstring says so."""
