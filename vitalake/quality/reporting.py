"""Checks on reporting sources: day/month order, code drift, late-arriving records and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.dates import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS, parse_date
from vitalake.operators.cleaning import cast_to_integers
from vitalake.operators.columns import with_columns_once
from vitalake.operators.lookup import lookup_join, filter_by_values
from vitalake.operators.reshape import aggregate_by, wide_to_long
from vitalake.plans.discharges import clean_stays, read_stays
from vitalake.sources.tables import read_table
from vitalake.storage.workspace import checkpointed

# Columns whose code distributions should be similar across sources.
CODED_COLUMNS = ("cveedad", "nacioen", "sexo", "motegre", "vez", "mes_estadistico")

_DRIFT_TOTALS = {
    "row_count": ["source_name", "column_name"],
    "all_uses": ["value"],
    "all_rows": ["column_name"],
}


def find_month_first_sources(records: DataFrame) -> DataFrame:
    """Return the sources in which more dates parse as month-first than as day-first."""
    raw_dates = records.selectExpr(
        "source_name", "explode(array(ingre, egreso)) AS text"
    )
    parsed = raw_dates.filter("contains(text, '/')").withColumns(
        {
            "day_first": parse_date("text", DAY_FIRST_FORMATS),
            "month_first": parse_date("text", MONTH_FIRST_FORMATS),
        }
    )
    margins = aggregate_by(
        parsed, ["source_name"], lead="count(month_first) - count(day_first)"
    )
    return margins.filter("lead > 0").select("source_name")


def month_first_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return corrected dates for stays from month-first sources that cleaning parsed as day-first.

    The repair doesn't use the reported length of stay, so comparing that length with the original
    and repaired dates provides an independent check.
    """
    records = read_table(spark, tables_dir, "discharges")
    affected = filter_by_values(
        records, "source_name", checkpointed(find_month_first_sources(records))
    )
    stays = clean_stays(
        affected.selectExpr("*", "ingre AS raw_ingre", "egreso AS raw_egreso")
    )
    repaired = with_columns_once(
        stays,
        {
            f"repaired_{name}": F.coalesce(
                parse_date(f"raw_{name}", MONTH_FIRST_FORMATS), name
            )
            for name in ("ingre", "egreso")
        },
    )
    return repaired.filter(
        "repaired_ingre != ingre OR repaired_egreso != egreso"
    ).selectExpr(
        "source_name",
        "line_no",
        "ingre",
        "egreso",
        "repaired_ingre",
        "repaired_egreso",
        "dias_esta <=> datediff(egreso, ingre) AS length_fitted",
        "dias_esta <=> datediff(repaired_egreso, repaired_ingre) AS length_fits",
    )


def discharge_source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure distribution drift between each source and all other sources, per coded column.

    A source that renumbers a code list or leaves a column blank still passes cleaning. `distance`
    is the total variation distance (0 to 1): the share of its records that would need recoding to
    match the rest. `excess_code` is its most overrepresented code, which can be null (no code).
    """
    records = read_table(spark, tables_dir, "discharges").select(
        "source_name", *CODED_COLUMNS
    )
    parsed = cast_to_integers(records, CODED_COLUMNS)
    codes = wide_to_long(parsed, ["source_name"], "column_name", "code")
    counts = aggregate_by(codes, codes.columns, uses="count(*)")
    # Wrap the join key in a struct so that null codes match like any other value.
    counts = checkpointed(counts.withColumn("value", F.struct("column_name", "code")))

    with_totals = counts
    for name, keys in _DRIFT_TOTALS.items():
        totals = checkpointed(aggregate_by(counts, keys, **{name: "sum(uses)"}))
        with_totals = lookup_join(with_totals, totals, keys)
    other_sources_share = "try_divide(all_uses - uses, all_rows - row_count)"
    return aggregate_by(
        with_totals.withColumn(
            "excess", F.expr(f"uses / row_count - {other_sources_share}")
        ),
        ["source_name", "column_name", "row_count"],
        uncoded_count="sum(if(code IS NULL, uses, 0))",
        distance="sum(if(excess < 0, 0, excess))",
        excess_code="(max(struct(excess, code)) FILTER (WHERE excess > 0)).code",
    )


def late_reported_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the share of stays per entity and year that arrived in a later year's source.

    This approximates how much the latest year's count will still grow. Each source is assigned
    its most frequent discharge year, regardless of its name.
    """
    keys = ["entidad", "anio"]
    stays = read_stays(spark, tables_dir)
    counts = checkpointed(aggregate_by(stays, ["source_name", *keys], stays="count(*)"))
    by_year = aggregate_by(counts, ["source_name", "anio"], stays="sum(stays)")
    sources = aggregate_by(
        by_year, ["source_name"], source_year="max(struct(stays, anio)).anio"
    )
    totals = aggregate_by(
        counts.join(sources, "source_name"),
        keys,
        stays="sum(stays)",
        late_stays="sum(if(source_year > anio, stays, 0))",
    )
    return totals.withColumn("late_share", F.expr("late_stays / stays"))


def hospital_reporting_gaps(
    spark: SparkSession, tables_dir: str, min_expected: int = 5
) -> DataFrame:
    """Find gaps of one or more months with no records between a hospital's reporting months.

    A gap is listed if the hospital's monthly average predicts at least `min_expected` discharges
    of any diagnosis during it. At 5, the probability of a gap occurring by chance is below 1%.
    """
    records = read_table(spark, tables_dir, "discharges").filter("unidad IS NOT NULL")
    with_month = with_columns_once(
        records, {"month": F.trunc(parse_date("egreso"), "month")}
    )
    with_month = with_month.filter("month IS NOT NULL")
    window_sql = "OVER (PARTITION BY unidad)"
    intervals = aggregate_by(
        with_month, ["unidad", "month"], stays="count(*)"
    ).selectExpr(
        "unidad",
        "add_months(month, 1) AS first_month",
        "add_months(lead(month) OVER (PARTITION BY unidad ORDER BY month), -1) AS last_month",
        f"sum(stays) {window_sql} AS all_stays",
        f"months_between(max(month) {window_sql}, min(month) {window_sql}) + 1 AS all_months",
    )
    gap_months = F.expr("int(months_between(last_month, first_month)) + 1")
    return (
        intervals.withColumn("silent_months", gap_months)
        .withColumn("expected_stays", F.expr("silent_months * all_stays / all_months"))
        .filter(f"silent_months > 0 AND expected_stays >= {min_expected}")
        .drop("all_stays", "all_months")
    )
