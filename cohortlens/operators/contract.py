"""The data contract for the clean tables, and gated publishing.

Every check yields rows ``(table, column, check, severity, n_failed,
example)``, one per failing rule, so the report stays small however much
data fails.  Hard rules block publishing; soft rules are reported only.
Each table's value rules are evaluated in one aggregation pass.

Hard: ``present`` (required column exists), ``not_null``, ``unique``,
``references`` (child ids missing from the parent, distinct ids counted),
``not_empty``.  Soft (NULLs pass): ``range`` (inclusive bounds), ``totals``
(positive + negative above total), ``future`` (time after ``as_of``) and
``row_ceiling`` (more child rows than parents x cap).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import run_folder
from cohortlens.sources.io import publish_version, read_table, write_table

HARD, SOFT = "hard", "soft"
REPORT_SCHEMA = "table string, column string, check string, severity string, n_failed bigint, example string"


@dataclass
class Contract:
    required: dict[str, list[str]]
    not_null: dict[str, list[str]]
    unique: dict[str, str]
    references: list[tuple[str, str, str]]          # (child table, parent table, key)
    ranges: dict[str, dict[str, tuple[float | None, float | None]]]
    totals: dict[str, tuple[str, str, str]] = field(default_factory=dict)  # table -> (pos, neg, total)
    future: dict[str, str] = field(default_factory=dict)                   # table -> time column
    ceiling: tuple[str, str, str, int] | None = None                       # (child, parent, key, cap)

    def checked(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` reduced to what the rules read.  Columns that only have to
        exist stay as empty ones."""
        read = {*self.not_null.get(name, []), *self.ranges.get(name, {}), *self.totals.get(name, ()),
                self.unique.get(name), self.future.get(name)}
        read |= {key for child, parent, key in self.references if name in (child, parent)}
        read |= {self.ceiling[2]} if self.ceiling and name in self.ceiling[:2] else set()
        return df.select(*[c if c in read else F.lit(None).alias(c) for c in df.columns
                           if c in read or c in self.required.get(name, [])])


# The contract of the clean reviews (R) and metadata (M) tables.
REVIEW_CONTRACT = Contract(
    required={
        "reviews": ["app_id", "recommendationid", "language", "review", "voted_up",
                    "timestamp_created", "weighted_vote_score", "steamid", "num_games_owned",
                    "playtime_forever", "playtime_at_review"],
        "metadata": ["app_id", "name", "total_positive", "total_negative", "total_reviews"],
    },
    not_null={"reviews": ["app_id", "recommendationid", "language"], "metadata": ["app_id"]},
    unique={"reviews": "recommendationid", "metadata": "app_id"},
    references=[("reviews", "metadata", "app_id")],
    ranges={
        "reviews": {"weighted_vote_score": (0, 1), "playtime_forever": (0, None),
                    "playtime_at_review": (0, None), "votes_up": (0, None),
                    "votes_funny": (0, None), "comment_count": (0, None)},
        "metadata": {"review_score": (0, 9), "metacritic_score": (0, 100),
                     "total_positive": (0, None), "total_negative": (0, None),
                     "total_reviews": (0, None), "price_final_usd": (0, None)},
    },
    totals={"metadata": ("total_positive", "total_negative", "total_reviews")},
    future={"reviews": "timestamp_created"},
    ceiling=("reviews", "metadata", "app_id", 10_000),
)


def _rule(table: str, column: str, check: str, severity: str, n: Column, example: Column) -> Column:
    return F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"),
                    F.lit(check).alias("check"), F.lit(severity).alias("severity"),
                    n.cast("bigint").alias("n_failed"), example.cast("string").alias("example"))


def _failing(cond: Column, value: Column) -> tuple[Column, Column]:
    hit = F.coalesce(cond, F.lit(False))
    return F.count_if(hit), F.any_value(F.when(hit, value.cast("string")), True)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)


def check_structure(spark: SparkSession, name: str, df: DataFrame, required: list[str]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    rows = [(name, c, "present", HARD, 1, c) for c in missing]
    return spark.createDataFrame(rows, REPORT_SCHEMA) if rows else _empty(spark)


def check_values(name: str, df: DataFrame, contract: Contract, as_of: Column) -> DataFrame:
    """not_null, range, totals, future and not_empty for one table, one pass."""
    rules, aggs = [], [F.count(F.lit(1)).alias("_rows")]
    i = 0

    def add(column: str, check: str, severity: str, cond: Column, value: Column) -> None:
        nonlocal i
        n, ex = _failing(cond, value)
        aggs.extend([n.alias(f"_n{i}"), ex.alias(f"_e{i}")])
        rules.append(_rule(name, column, check, severity, F.col(f"_n{i}"), F.col(f"_e{i}")))
        i += 1

    for c in contract.not_null.get(name, []):
        if c in df.columns:
            add(c, "not_null", HARD, F.col(c).isNull(), F.lit(None))
    for c, (lo, hi) in contract.ranges.get(name, {}).items():
        if c not in df.columns:
            continue
        x = F.col(c)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (x < lo)
        if hi is not None:
            bad = bad | (x > hi)
        add(c, "range", SOFT, bad, x)
    if name in contract.totals:
        pos, neg, tot = contract.totals[name]
        if all(c in df.columns for c in (pos, neg, tot)):
            parts = [F.coalesce(F.col(c), F.lit(0)) for c in (pos, neg, tot)]
            add(tot, "totals", SOFT, parts[0] + parts[1] > parts[2], F.col(tot))
    if name in contract.future and contract.future[name] in df.columns:
        c = contract.future[name]
        add(c, "future", SOFT, F.col(c) > as_of, F.col(c))
    agg = df.agg(*aggs)
    empty_rule = _rule(name, "*", "not_empty", HARD, F.when(F.col("_rows") == 0, 1).otherwise(0), F.lit(None))
    return agg.select(F.inline(F.array(*rules, empty_rule))).where(F.col("n_failed") > 0)


def check_unique(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once."""
    dup = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    return dup.agg(_rule(name, key, "unique", HARD, F.coalesce(F.sum("c"), F.lit(0)),
                         F.any_value(F.col(key).cast("string"))).alias("r")) \
        .select("r.*").where(F.col("n_failed") > 0)


def check_references(child_name: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child keys missing from the parent."""
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    missing = keys.join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(_rule(child_name, key, "references", HARD, F.count(F.lit(1)),
                             F.any_value(F.col(key))).alias("r")) \
        .select("r.*").where(F.col("n_failed") > 0)


def check_row_ceiling(child_name: str, child: DataFrame, parent: DataFrame, key: str, cap: int) -> DataFrame:
    """Soft: more child rows than distinct parent keys x cap (one failing row)."""
    n_parents = parent.select(F.count_distinct(key)).scalar()
    return child.agg(F.count(F.lit(1)).alias("rows")).select(
        _rule(child_name, "*", "row_ceiling", SOFT,
              F.when(F.col("rows") > n_parents * cap, 1).otherwise(0),
              F.col("rows")).alias("r")).select("r.*").where(F.col("n_failed") > 0)


def validate(tables: dict[str, DataFrame], contract: Contract = REVIEW_CONTRACT,
             as_of: Column | None = None) -> DataFrame:
    """Every violation of ``contract`` over ``tables`` (name -> DataFrame)."""
    spark = next(iter(tables.values())).sparkSession
    as_of = F.current_timestamp() if as_of is None else as_of
    parts = []
    for name, df in tables.items():
        parts.append(check_structure(spark, name, df, contract.required.get(name, [])))
        parts.append(check_values(name, df, contract, as_of))
        key = contract.unique.get(name)
        if key and key in df.columns:
            parts.append(check_unique(name, df, key))
    for child, parent, key in contract.references:
        if key in tables[child].columns and key in tables[parent].columns:
            parts.append(check_references(child, tables[child], tables[parent], key))
    if contract.ceiling:
        child, parent, key, cap = contract.ceiling
        if key in tables[parent].columns:
            parts.append(check_row_ceiling(child, tables[child], tables[parent], key, cap))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


class ContractViolation(RuntimeError):
    def __init__(self, report: list):
        self.report = report
        super().__init__(f"{sum(1 for r in report if r['severity'] == HARD)} hard contract rule(s) failed")


@dataclass
class PublishResult:
    ok: bool
    version: str | None
    report: DataFrame


def stage(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` written to a fresh folder of the work root and read back.

    What is validated, counted and published from here on is the same data,
    whatever lands in the meantime."""
    spark = next(iter(tables.values())).sparkSession
    base = run_folder(spark, "staged")
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    return {name: read_table(spark, f"{base}/{name}", df.schema) for name, df in tables.items()}


def publish_staged(staged: dict[str, DataFrame], root: str, contract: Contract = REVIEW_CONTRACT) -> PublishResult:
    """Validate staged tables and publish them together as one new version below
    ``root`` if no hard rule fails; otherwise nothing is written there."""
    spark = next(iter(staged.values())).sparkSession
    rows = validate({n: contract.checked(n, df) for n, df in staged.items()}, contract).collect()  # one per failing rule
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if any(r["severity"] == HARD for r in rows):
        return PublishResult(False, None, report)
    return PublishResult(True, publish_version(spark, staged, root), report)


def promote(tables: dict[str, DataFrame], root: str, contract: Contract = REVIEW_CONTRACT) -> PublishResult:
    """Stage, validate and publish ``tables``.  A hard failure raises a
    :class:`ContractViolation` that carries the report."""
    result = publish_staged(stage(tables), root, contract)
    if not result.ok:
        raise ContractViolation(result.report.collect())
    return result
