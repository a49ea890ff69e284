"""Validation of typed rows against the sales table's constraints, which Parquet can't enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_KEY,
    SALES_RULES,
    SALES_SCHEMA,
    Rule,
    require_columns,
)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule] = SALES_RULES) -> DataFrame:
    """Return rows that pass all rules, cast to the table schema with amounts rounded to cents."""
    require_columns(df, BUSINESS_COLUMNS)
    return _cast_to_table_schema(df.filter(_passes_rules(rules)))


def invalid_rows(df: DataFrame, rules: Sequence[Rule] = SALES_RULES) -> DataFrame:
    """Return rows that violate a rule, with their original values and their ``broken_rules``."""
    require_columns(df, BUSINESS_COLUMNS)
    return df.filter(~_passes_rules(rules)).withColumn(
        "broken_rules", _violated_rules(rules)
    )


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule] = SALES_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and invalid rows."""
    return filter_valid_rows(df, rules), invalid_rows(df, rules)


def enforce_rules(df: DataFrame, rules: Sequence[Rule] = SALES_RULES) -> DataFrame:
    """Cast all rows to the table schema. An invalid row fails the job, naming the violated rule."""
    require_columns(df, BUSINESS_COLUMNS)
    cases = (
        f"WHEN ({rule.check}) IS FALSE THEN '{rule.kind} of {rule.column}'"
        for rule in rules
    )
    message = F.expr(f"'a row breaks the rule ' || CASE {' '.join(cases)} END")
    return _cast_to_table_schema(
        df.filter(F.isnull(F.assert_true(_passes_rules(rules), message)))
    )


def count_violations(
    invalid_df: DataFrame, rules: Sequence[Rule] = SALES_RULES
) -> DataFrame:
    """Count violations per rule in the output of ``invalid_rows``, including zero counts."""
    counts = ", ".join(
        f"named_struct({_rule_fields_sql(rule)}, 'n_rows', "
        f"count_if(array_contains(broken_rules, named_struct({_rule_fields_sql(rule)}))))"
        for rule in rules
    )
    return invalid_df.agg(F.expr(f"array({counts}) AS counts")).select(
        F.inline("counts")
    )


def count_duplicate_keys(df: DataFrame) -> DataFrame:
    """Count duplicate rows by business key, using the output schema of ``count_violations``."""
    return df.dropna(subset=BUSINESS_KEY).agg(
        F.lit("unique").alias("rule"),
        F.lit(",".join(BUSINESS_KEY)).alias("column_name"),
        (F.count("*") - F.count_distinct(*BUSINESS_KEY)).alias("n_rows"),
    )


def _passes_rules(rules: Sequence[Rule]) -> Column:
    return F.expr(" AND ".join(f"({rule.check}) IS NOT FALSE" for rule in rules))


def _rule_fields_sql(rule: Rule) -> str:
    return f"'rule', '{rule.kind}', 'column_name', '{rule.column}'"


def _violated_rules(rules: Sequence[Rule]) -> Column:
    exprs = (
        f"IF(({rule.check}) IS FALSE, named_struct({_rule_fields_sql(rule)}), NULL)"
        for rule in rules
    )
    return F.expr(f"array_compact(array({', '.join(exprs)}))")


def _cast_to_table_schema(df: DataFrame) -> DataFrame:
    input_schema = df.schema
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in SALES_SCHEMA
        if field.name in BUSINESS_COLUMNS
        and input_schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df
