"""Render Markdown reports from each scoring run's analysis document and score file."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    rpad,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from creditloom.frames import (
    evaluate_once,
    unpivot_columns,
    to_aliased_columns,
    with_columns_evaluated_once,
)
from creditloom.functions import json_text
from creditloom.functions.numbers import format_double
from creditloom.functions.score_ranges import CLASSIFICATIONS, RANGE_NAMES
from creditloom.functions.times import format_utc
from creditloom.operators.analysis import DOCUMENT_KEYS
from creditloom.storage.scratch import broadcast_if_small


class ReportMetric(NamedTuple):
    """A numeric analysis field and its format spec. An absent value renders as `missing` if set, otherwise as 0."""

    section: str
    key: str
    spec: str
    missing: str | None = None

    def text(self) -> Column:
        value = json_text.number(col(self.section)[self.key])
        return coalesce(
            format_double(value, lit(self.spec)),
            lit(self.missing or format(0.0, self.spec)),
        )


_STATS = "score_stats"
_DISTRIBUTION = "score_distribution"
_LOW = "low_score_behavior"
_HIGH = "high_score_behavior"

# Source field and format for each template placeholder that holds a single number.
REPORT_METRICS = {
    "STATS_MEAN_SCORE": ReportMetric(_STATS, "mean", ".1f"),
    "STATS_MEDIAN_SCORE": ReportMetric(_STATS, "median", ".0f"),
    "STATS_STD_DEV": ReportMetric(_STATS, "std", ".1f"),
    "LOW_SCORE_COUNT": ReportMetric(_LOW, "count", ".0f", missing="N/A"),
    "LOW_SCORE_AVG_DAYS": ReportMetric(_LOW, "avg_days_active", ".1f"),
    "LOW_SCORE_AVG_LIQS": ReportMetric(_LOW, "avg_liquidations", ".2f"),
    "LOW_SCORE_AVG_CONSEC_ACTIONS": ReportMetric(
        _LOW, "avg_consecutive_actions", ".1%"
    ),
    "LOW_SCORE_AVG_SHORT_INTERVALS": ReportMetric(
        _LOW, "avg_very_short_intervals", ".1%"
    ),
    "HIGH_SCORE_COUNT": ReportMetric(_HIGH, "count", ".0f", missing="N/A"),
    "HIGH_SCORE_AVG_DAYS": ReportMetric(_HIGH, "avg_days_active", ".1f"),
    "HIGH_SCORE_DEPOSIT_RATIO": ReportMetric(
        _HIGH, "avg_deposit_to_borrow_ratio", ",.0f"
    ),
    "HIGH_SCORE_REPAY_RATIO": ReportMetric(_HIGH, "avg_repay_to_borrow_ratio", ",.0f"),
    "HIGH_SCORE_UNIQUE_RESERVES": ReportMetric(_HIGH, "avg_unique_reserves", ".1f"),
    "HIGH_SCORE_HEALTHY_PATTERNS": ReportMetric(_HIGH, "avg_healthy_patterns", ".1%"),
}
# Archives do not include a run's transactions, so transaction placeholders use static values.
ARCHIVE_PLACEHOLDER_VALUES = {
    "OVERVIEW_TXN_PERIOD": "Sample Data",
    "OVERVIEW_TOTAL_TXNS": "Not Calculated",
    "OVERVIEW_AVG_TXNS": "Not Calculated",
}

# Placeholder for table cells to populate, and the minimum cell widths of a rendered row.
TO_BE_FILLED = "[TBF]"
_CELL_WIDTHS = (11, 5, 10, 14)

_CELL_SEPARATOR_PATTERN = r"(?U)\s*+\|\s*+"
_PLACEHOLDER_BOUNDARY_PATTERN = r"(?=\[)|(?<=\])"


def _with_analysis(score_runs: DataFrame) -> DataFrame:
    """Add `analysis`: the root node of the run's document, or null if it is not a JSON object."""
    parsed = with_columns_evaluated_once(
        score_runs,
        {"document": json_text.document(col("analysis_json"), allow_nan=True)},
    )
    root = json_text.root(col("document"))
    return parsed.withColumn("analysis", when(json_text.is_object(root), root))


def unreadable_runs(score_runs: DataFrame) -> DataFrame:
    """Return the runs excluded from reporting because their analysis is `missing` or `unreadable`."""
    reason = when(col("analysis_json").isNull(), "missing").otherwise("unreadable")
    return (
        _with_analysis(score_runs)
        .filter("analysis IS NULL")
        .select("run_id", "run_at", reason.alias("reason"))
    )


def readable_runs(score_runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Return the runs to report on, with their parsed analysis sections and score file row count (`lines`)."""
    sections = {
        name: json_text.fields(col("sections")[name], keys)
        for name, keys in DOCUMENT_KEYS.items()
    }
    runs = _with_analysis(score_runs).filter("analysis IS NOT NULL")
    runs = with_columns_evaluated_once(
        runs, {"sections": json_text.fields(col("analysis"), list(sections))}
    )
    runs = with_columns_evaluated_once(runs, sections)
    row_counts = run_scores.groupBy("run_id").agg(count("*").alias("lines"))
    return (
        runs.select("run_id", "run_at", *sections)
        .join(row_counts, "run_id", "left")
        .fillna({"lines": 0})
    )


def _placeholders(static_values: Mapping[str, str]) -> dict[str, Column]:
    return {
        **{name: lit(text) for name, text in static_values.items()},
        **{name: metric.text() for name, metric in REPORT_METRICS.items()},
        "OVERVIEW_TOTAL_WALLETS": col("lines").cast("string"),
        "STATS_SCORE_RANGE": concat_ws(
            " - ", *(ReportMetric(_STATS, key, ".0f").text() for key in ("min", "max"))
        ),
    }


def placeholder_values(runs: DataFrame) -> DataFrame:
    """Return the formatted value of every placeholder for each run from `readable_runs`."""
    placeholders = _placeholders(ARCHIVE_PLACEHOLDER_VALUES)
    values = unpivot_columns(
        runs.select("run_id", *to_aliased_columns(placeholders)),
        ["run_id"],
        list(placeholders),
        "placeholder",
    )
    return values.withColumnRenamed("value", "value_text")


def _class_rows_by_range() -> Column:
    """Map each score range to its classification table row. `wallets` is null if no count was recorded."""
    entries = []
    for name, classification in zip(RANGE_NAMES, CLASSIFICATIONS, strict=True):
        wallet_count = json_text.literal(col(_DISTRIBUTION)[name]).try_cast("long")
        share = coalesce(try_divide(wallet_count, col("lines")), lit(0.0))
        fields = {
            "wallets": wallet_count,
            "percentage": format_double(share, lit(".1%")),
        }
        entries += [
            lit(name),
            struct(
                *to_aliased_columns(fields), lit(classification).alias("classification")
            ),
        ]
    return create_map(*entries)


def class_table(runs: DataFrame) -> DataFrame:
    """Return the count, percentage and class of each recorded score range for each run from `readable_runs`."""
    class_rows = runs.withColumn("classes", _class_rows_by_range()).select(
        "run_id", explode_outer("classes").alias("range", "line")
    )
    return class_rows.selectExpr("run_id", "range AS score_range", "line.*").filter(
        "wallets IS NOT NULL"
    )


def _pad(text: Column, width: int) -> Column:
    return rpad(text, greatest(length(text), lit(width)), " ")


def _fill_table_line(line: Column) -> Column:
    """Populate a `TO_BE_FILLED` table row with its score range's metrics. Return other lines unchanged."""

    def fill_cells(cells: Column) -> Column:
        range_name = get(cells, 1)
        label = regexp_replace(get(cells, 4), r"(?U)\s+\z", "")

        def format_line(entry: Column) -> Column:
            padded = map(
                _pad,
                (
                    range_name,
                    entry["wallets"].cast("string"),
                    entry["percentage"],
                    label,
                ),
                _CELL_WIDTHS,
            )
            is_complete = (size(cells) > len(_CELL_WIDTHS)) & entry[
                "wallets"
            ].isNotNull()
            return when(
                is_complete, concat(lit("| "), concat_ws(" | ", *padded), lit(" |"))
            )

        return evaluate_once(try_element_at("classes", range_name), format_line)

    return coalesce(
        when(
            line.contains(TO_BE_FILLED),
            evaluate_once(split(line, _CELL_SEPARATOR_PATTERN), fill_cells),
        ),
        line,
    )


def render_reports(
    runs: DataFrame,
    templates: DataFrame,
    static_values: Mapping[str, str] = ARCHIVE_PLACEHOLDER_VALUES,
) -> DataFrame:
    """Render one `report` per template for each run from `readable_runs`. Unknown placeholders are left unchanged.

    The template list is short and fixed, so each run is exploded by template name and joined to the bodies.
    """
    placeholders = {
        **_placeholders(static_values),
        "GENERATED_ON": format_utc(col("run_at")),
    }
    template_names = templates.agg(collect_list("template_name")).scalar()
    # Split each template at its placeholders once. `mark` is the index of a segment's replacement value, if any.
    placeholder_tokens = lit([f"[{name}]" for name in placeholders])
    segments = transform(
        split("body", _PLACEHOLDER_BOUNDARY_PATTERN),
        lambda text: struct(
            *to_aliased_columns(
                {
                    "text": text,
                    "mark": (array_position(placeholder_tokens, text) - 1).cast("int"),
                }
            )
        ),
    )
    run_columns = {
        "texts": array(*placeholders.values()),
        "classes": _class_rows_by_range(),
        "template_names": template_names,
    }
    # Template rows are wide, so estimate the broadcast size in lines of text rather than rows.
    line_count = templates.agg(F.sum(ceil(length("body") / 80))).first()[0] or 0
    run_templates = (
        runs.select("run_id", *to_aliased_columns(run_columns))
        .withColumn("template_name", explode("template_names"))
        .join(
            broadcast_if_small(
                templates.select("template_name", segments.alias("pieces")), line_count
            ),
            "template_name",
        )
    )
    body = array_join(
        transform("pieces", lambda x: coalesce(get("texts", x["mark"]), x["text"])), ""
    )
    report = array_join(transform(split(body, "\n"), _fill_table_line), "\n")
    return run_templates.select("run_id", "template_name", report.alias("report"))
