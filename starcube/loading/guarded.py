"""Insert-only load that accepts or rejects each incoming batch atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.loading.warehouse import (
    WarehouseLoad,
    ValidatedFeed,
    filter_unloaded_records,
)
from starcube.model import (
    FACT_KEY,
    FACT_TABLE,
    FEED_FIELDS,
    LOCATION,
    MAX_NAME_LENGTH,
    MEASURES,
    PRODUCT,
    TIME,
)
from starcube.operators.cleaning import validate_records
from starcube.operators.dimensions import (
    FACT_PARTITIONS,
    resolve_foreign_keys,
    add_fact_partition_columns,
)
from starcube.operators.joins import join_lookup
from starcube.operators.master_data import Catalogue
from starcube.runtime import stage
from starcube.sources.publishing import Draft

_IS_CANDIDATE = "nvl(reject_reason = 'bad_master', true)"
_HAS_NULL = " OR ".join(
    f"{name} IS NULL" for name in (*LOCATION.attributes, *PRODUCT.attributes)
)
_IS_TOO_LONG = " OR ".join(
    f"length({level}) > {MAX_NAME_LENGTH}"
    for level in (*LOCATION.levels, *PRODUCT.levels)
)

# Maps each violation count column to the constraint it checks.
_VIOLATION_CONSTRAINTS = {
    "null_violations": "not_null",
    "length_violations": "max_length",
    "key_violations": "primary_key",
}


def _find_key_conflicts(sales: DataFrame, draft: Draft) -> DataFrame:
    """Return the batch ID and keys of each sale whose primary key is already in the fact table.

    A sale can only conflict if its day, shop and article all exist in the dimensions. Other sales
    are filtered out first, and the fact scan is pruned to the months of the remaining sales.
    """
    dim_tables = {d: draft.table(d.table) for d in (LOCATION, PRODUCT)}
    sale_keys = stage(
        resolve_foreign_keys(sales, dim_tables)
        .where(" AND ".join(f"{key} IS NOT NULL" for key in FACT_KEY))
        .select("batch_id", *FACT_KEY, *FACT_PARTITIONS)
    )
    return sale_keys.join(
        draft.matching(FACT_TABLE, sale_keys), list(FACT_KEY), "left_semi"
    )


def _count_batch_violations(validated: DataFrame, draft: Draft) -> DataFrame:
    """Count constraint violations per batch and derive each batch's status."""
    time_dim = draft.table(TIME.table)
    flagged = validated.withColumn("is_candidate", F.expr(_IS_CANDIDATE))
    sales = add_fact_partition_columns(
        resolve_foreign_keys(flagged, {TIME: time_dim}), time_dim
    )
    conflicts = _find_key_conflicts(sales.where("is_candidate"), draft)
    conflict_flags = conflicts.selectExpr("batch_id", "true AS is_taken")
    has_violations = " + ".join(_VIOLATION_CONSTRAINTS) + " > 0"
    return stage(
        sales.unionByName(conflict_flags, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.expr("count_if(is_candidate) AS candidates"),
            F.expr("count_if(is_candidate AND has_null) AS null_violations"),
            F.expr("count_if(is_candidate AND is_too_long) AS length_violations"),
            F.expr("count_if(is_taken) AS key_violations"),
            *(
                F.expr(f"sum(IF(is_candidate, {name}, 0)) AS {name}")
                for name in MEASURES
            ),
        )
        .selectExpr(
            "batch_id",
            "candidates",
            *_VIOLATION_CONSTRAINTS,
            f"IF({has_violations}, 'refused', 'appended') AS status",
            f"IF({has_violations}, 0, salesunit) AS added_units",
            f"IF({has_violations}, 0, profit) AS added_profit",
        )
    )


def append_batches(records: DataFrame, catalogue: Catalogue, root: str) -> DataFrame:
    """Insert the batches that satisfy the warehouse constraints and return each batch's status.

    A batch is rejected if any of its sales has a dimension member with a null attribute or an
    overlong name, or duplicates an existing fact key. Its sales are then quarantined with the
    violated constraints as the reason. Existing rows are never modified, and their own violations
    do not block the load. Each ``row_id`` is processed only once.
    """
    draft = Draft(records.sparkSession, root)
    validated = stage(
        validate_records(filter_unloaded_records(records, draft), catalogue).selectExpr(
            *(
                "row_id",
                "batch_id",
                "reject_reason",
                "field_count",
                *FEED_FIELDS,
                "day",
                *MEASURES,
            ),
            f"{_HAS_NULL} AS has_null",
            f"{_IS_TOO_LONG} AS is_too_long",
        )
    )
    batch_results = _count_batch_violations(validated, draft)
    violations_sql = ", ".join(
        f"IF({column} > 0, '{rule}', NULL)"
        for column, rule in _VIOLATION_CONSTRAINTS.items()
    )
    rejected_batches = batch_results.where("status = 'refused'").selectExpr(
        "batch_id", f"concat_ws(' ', 'refused_batch:', {violations_sql}) AS refusal"
    )
    joined = join_lookup(validated, rejected_batches, "batch_id")
    with_reasons = joined.withColumn(
        "reject_reason", F.coalesce("reject_reason", "refusal")
    )
    WarehouseLoad(draft, ValidatedFeed(with_reasons), catalogue).run()
    return batch_results
