"""Data quality checks: row validation, load scoring and reconciliation of totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import concat_matching_labels, matching_labels
from lakewright.functions.money import exact_difference, exact_sum
from lakewright.operators.joins import join_dimension
from lakewright.operators.rows import union_by_name

QUALITY_THRESHOLD = 95


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add is_valid and failure_reason, the failed rule names joined by '|'. A rule that evaluates to null fails."""
    failure_reason = concat_matching_labels(
        {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )
    return df.withColumn("failure_reason", failure_reason).selectExpr(
        "* EXCEPT (failure_reason)",
        "failure_reason = '' AS is_valid",
        "nullif(failure_reason, '') AS failure_reason",
    )


def compute_quality_scores(
    validated_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Compute row counts and the percentage of valid rows per load; an empty load scores 0."""
    total_count = F.count("*")
    valid_count = F.count_if("is_valid")
    return validated_df.groupBy(*group_cols).agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_rows"),
        (total_count - valid_count).alias("invalid_rows"),
        F.coalesce(F.try_divide(valid_count * 100, total_count), F.lit(0.0)).alias(
            "dq_score"
        ),
        (valid_count * 100 < total_count * threshold).alias("below_threshold"),
    )


def summarize_health(df: DataFrame, key: str, ingested_at_col: str) -> DataFrame:
    """Return one row with total_rows, null_keys, duplicate_rows (null counts as one key) and latest_ingest_ts."""
    key_stats_df = df.groupBy(key).agg(
        F.count("*").alias("copies"), F.max(ingested_at_col).alias("newest")
    )
    return key_stats_df.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows",
        f"coalesce(sum(copies) FILTER (WHERE `{key}` IS NULL), 0) AS null_keys",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        "max(newest) AS latest_ingest_ts",
    )


def reconcile(
    detail_df: DataFrame,
    detail_amount_col: str,
    summary_df: DataFrame,
    summary_amount_col: str,
) -> DataFrame:
    """Return one row with detail_total, summary_total, difference and status: PASS if below one cent, else FAIL."""
    amounts_df = union_by_name(
        [
            detail_df.select(F.col(detail_amount_col).alias("detail")),
            summary_df.select(F.col(summary_amount_col).alias("summary")),
        ]
    )
    totals_df = amounts_df.agg(
        *[
            F.coalesce(exact_sum(name), F.lit(0.0)).alias(f"{name}_total")
            for name in amounts_df.columns
        ]
    )
    comparison_df = totals_df.withColumn(
        "difference", F.abs(exact_difference("detail_total", "summary_total"))
    )
    return comparison_df.withColumn(
        "status", F.when(F.col("difference") < 0.01, "PASS").otherwise("FAIL")
    )


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. A null value violates only a 'required' rule.

    The kinds are 'required'; 'pattern' (the whole value matches ``pattern``); 'range' (``minimum`` to
    ``maximum``); 'reference' (the trimmed value is in the lookup table named ``reference``); and 'unique'
    (the value does not duplicate an earlier row in the same ``within`` group).
    """

    name: str
    kind: str
    column: str
    pattern: str | None = None
    minimum: float | None = None
    maximum: float | None = None
    reference: str | None = None
    within: str | None = None


def broken_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    order_cols: Sequence[str],
    references: Mapping[str, DataFrame],
) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row violates.

    ``order_cols`` uniquely identifies and orders the rows. ``references`` holds single-column lookup tables.
    """
    checked_df, violations = df, {}
    for index, rule in enumerate(rules):
        value = F.col(rule.column)
        match_col = f"_found_{index}"
        match rule.kind:
            case "required":
                violations[rule.name] = value.isNull()
            case "pattern":
                violations[rule.name] = ~value.rlike(rf"\A(?:{rule.pattern})\z")
            case "range":
                violations[rule.name] = (value < F.lit(rule.minimum)) | (
                    value > F.lit(rule.maximum)
                )
            case "reference":
                reference_df = (
                    references[rule.reference]
                    .toDF("_wanted")
                    .distinct()
                    .withColumn(match_col, F.lit(True))
                )
                checked_df = join_dimension(
                    checked_df.withColumn("_wanted", F.trim(value)),
                    reference_df,
                    ["_wanted"],
                    order_cols,
                )
                violations[rule.name] = value.isNotNull() & F.isnull(match_col)
            case "unique":
                keys = [name for name in (rule.within, rule.column) if name]
                key_counts_df = df.groupBy(*keys).agg(
                    F.min(F.struct(*order_cols)).alias(match_col),
                    F.count("*").alias("_copies"),
                )
                checked_df = join_dimension(
                    checked_df,
                    key_counts_df.filter("_copies > 1").drop("_copies"),
                    keys,
                    order_cols,
                )
                violations[rule.name] = F.struct(*order_cols) > F.col(match_col)
            case _:
                raise ValueError(f"Rule {rule.name} has the unknown kind {rule.kind!r}")
    return checked_df.select(
        *df.columns, matching_labels(violations).alias("broken_rules")
    )
