"""Recover otherwise valid ratings that a refresh quarantined for a duplicate id or an unknown user or movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from reelmart.functions.text import UNKNOWN
from reelmart.operators.constraints import (
    require_no_violations,
    violations,
    with_foreign_key_flags,
)
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join, prefilter_by_keys
from reelmart.operators.ordering import with_global_position
from reelmart.operators.sizing import choose_bounded_partition_count
from reelmart.plans.etl.cleaning import (
    DUPLICATE,
    UNKNOWN_MOVIE,
    UNKNOWN_USER,
    parse_columns,
)
from reelmart.plans.etl.refresh import quarantine_of
from reelmart.schemas import COLUMNS, FOREIGN_KEYS, TABLES, TEXT, WAREHOUSE_SCHEMAS
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Load, Warehouse

# Rows that match on these columns are duplicate submissions of the same rating.
_RATING_DEDUP_KEYS = ["id", *FOREIGN_KEYS]


def _build_placeholder_rows(table: str, ids: DataFrame) -> DataFrame:
    defaults = {
        field.name: lit(UNKNOWN if field.dataType == TEXT else 0)
        for field in WAREHOUSE_SCHEMAS[table][1:]
    }
    return ids.toDF("id").distinct().withColumns(defaults)


def recover_rejected_ratings(warehouse: Warehouse, max_id: int) -> DataFrame:
    """Move recoverable ratings from quarantine into the warehouse in one release, and return them.

    A rating whose id collides with an earlier row gets a new id above `max_id`, the largest id in the lake.
    Unknown users and movies get placeholder rows. Existing rows are never updated, and a rerun recovers nothing.
    """
    load = Load(warehouse)
    quarantine_table = quarantine_of("ratings")
    recoverable = load.read(quarantine_table).filter(
        col("reason").isin(DUPLICATE, UNKNOWN_USER, UNKNOWN_MOVIE)
    )
    raw_fields = (col("raw")[name].alias(name) for name in COLUMNS["ratings"])
    candidates = recoverable.select(
        "line_no", *raw_fields, (col("reason") == DUPLICATE).alias("clashes")
    )
    candidates = materialize(parse_columns("ratings", candidates).drop("reason"))

    first_row = F.min(struct("line_no", "score", "clashes")).alias("first")
    deduplicated = (
        candidates.groupBy(*_RATING_DEDUP_KEYS)
        .agg(first_row)
        .select(*_RATING_DEDUP_KEYS, "first.*")
    )
    existing = prefilter_by_keys(load.read("ratings"), candidates, "id")
    missing = deduplicated.join(
        existing.repartition(
            choose_bounded_partition_count(existing), *_RATING_DEDUP_KEYS
        ),
        _RATING_DEDUP_KEYS,
        "left_anti",
    )
    ordered = with_global_position(materialize(missing), desc("clashes"), "line_no")
    flagged = with_foreign_key_flags(
        ordered, {table: load.read(table) for table in TABLES}, "line_no"
    )
    recovered = materialize(
        flagged.selectExpr(
            *(
                "line_no",
                "id AS old_id",
                f"IF(clashes, position + {max_id}L, id) AS id",
                *FOREIGN_KEYS,
                "score",
            ),
            *(
                "NOT user_known AS placeholder_user",
                "NOT movie_known AS placeholder_movie",
            ),
        )
    )

    def add_placeholders(foreign_key: str) -> None:
        unknown_ids = recovered.filter(
            f"placeholder_{foreign_key.removesuffix('_id')}"
        ).select(foreign_key)
        load.append(
            FOREIGN_KEYS[foreign_key],
            _build_placeholder_rows(FOREIGN_KEYS[foreign_key], unknown_ids),
        )

    run_concurrently(warehouse.spark, FOREIGN_KEYS, add_placeholders)
    load.append("ratings", recovered)
    original_keys = recovered.selectExpr("old_id AS id", *FOREIGN_KEYS)
    resolved_rejects = lookup_join(
        candidates, original_keys, _RATING_DEDUP_KEYS, "left_semi", spread_by="line_no"
    )
    load.write(
        quarantine_table,
        load.read(quarantine_table).join(resolved_rejects, "line_no", "left_anti"),
    )
    require_no_violations(
        violations({table: load.read(table) for table in TABLES}),
        "recovering would break a constraint",
    )
    load.publish([*TABLES, quarantine_table])
    return recovered
