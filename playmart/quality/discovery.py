"""Discover the minimal keys (unique column combinations) of a table.

The search traverses the lattice of column sets bottom-up. The columns on which two distinct rows match form an agree
set, and no subset of it can be a key, so the candidates are always the minimal sets not contained in a known agree set.
Each pass groups all rows by a batch of candidates. A candidate without duplicates is a minimal key; any other yields
more agree sets. Only the sets on the border between keys and non-keys need a pass, rather than all 2 ** n.

A pass shuffles a hash of each candidate's values. Unique hashes prove a key, and row pairs are compared by value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lag,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playmart.functions.numbers import total
from playmart.operators.frames import create_literal_df
from playmart.operators.ranking import top_n_per_group
from playmart.session import stored

CANDIDATES_PER_PASS = 12
PAIRS_PER_CANDIDATE = 256
# Sample size for the initial agree sets. Sampling only saves passes; every key is validated against all rows.
PREVIEW_ROWS = 20_000

KEY_REPORT_SCHEMA = {
    "key_columns": "string",
    "key_size": "int",
    "distinct_rows": "bigint",
    "null_rows": "bigint",
    "repeated_rows": "bigint",
}

ColumnSet = frozenset[str]


def find_minimal_keys(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return every minimal subset of `columns` (default: all) that uniquely identifies the table's distinct rows.

    Nulls compare equal, as do NaNs and signed zeros. Each key is reported with the table's `distinct_rows`, how many of
    those have a null in the key (`null_rows`), and the duplicate count (`repeated_rows`). An empty table has no keys.
    """
    alias_to_name = {
        f"c{index}": name for index, name in enumerate(columns or table.columns)
    }
    renamed = table.select(
        *(col(f"`{name}`").alias(alias) for alias, name in alias_to_name.items())
    )
    with stored(
        renamed.groupBy(*alias_to_name)
        .count()
        .withColumn("id", monotonically_increasing_id())
    ) as rows:
        keys = _search_minimal_keys(rows, list(alias_to_name))
        null_aggs = (
            count_if(array_contains(array(*map(isnull, key)), True)) for key in keys
        )
        distinct_count, row_count, *null_counts = rows.agg(
            count("*"), total("count"), *null_aggs
        ).first()
    report_rows = [
        (
            ",".join(sorted(map(alias_to_name.get, key))),
            len(key),
            distinct_count,
            null_rows,
            row_count - distinct_count,
        )
        for key, null_rows in zip(keys, null_counts, strict=True)
    ]
    return create_literal_df(
        table.sparkSession, KEY_REPORT_SCHEMA, report_rows if distinct_count else []
    )


def _search_minimal_keys(rows: DataFrame, columns: list[str]) -> list[ColumnSet]:
    candidates = _refine_candidates(
        {frozenset([name]) for name in columns},
        _sample_agree_sets(rows, columns),
        columns,
    )
    checked: set[ColumnSet] = set()
    while batch := sorted(
        candidates - checked, key=lambda cols: (len(cols), sorted(cols))
    )[:CANDIDATES_PER_PASS]:
        checked.update(batch)
        candidates = _refine_candidates(
            candidates, _counterexamples(rows, batch, columns), columns
        )
    return sorted(candidates, key=sorted)


def _refine_candidates(
    candidates: set[ColumnSet], agree_sets: Iterable[ColumnSet], columns: list[str]
) -> set[ColumnSet]:
    """Return the minimal supersets of the candidates that are not contained in any of the `agree_sets`."""
    for agree_set in sorted(agree_sets, key=len, reverse=True):
        retained = {cols for cols in candidates if not cols <= agree_set}
        extended = {
            cols | {name}
            for cols in candidates - retained
            for name in columns
            if name not in agree_set
        }
        candidates = retained | {
            cols for cols in extended if not any(other <= cols for other in retained)
        }
    return candidates


def _sample_agree_sets(rows: DataFrame, columns: list[str]) -> set[ColumnSet]:
    """Return the agree sets of adjacent rows in a sample, sorted by each rotation of the column list."""
    row_struct = struct(*columns)
    sort_orders = (columns[start:] + columns[:start] for start in range(len(columns)))
    neighbors = array(
        *(lag(row_struct).over(Window.orderBy(*order)) for order in sort_orders)
    )
    sample_df = rows.filter(col("id") < PREVIEW_ROWS).select(
        row_struct.alias("one"), neighbors.alias("neighbors")
    )
    return _collect_agree_sets(
        sample_df.select("one", explode(array_compact("neighbors")).alias("other")),
        columns,
    )


def _counterexamples(
    rows: DataFrame, candidates: list[ColumnSet], columns: list[str]
) -> set[ColumnSet]:
    """Return the agree sets of a sample of duplicate row pairs for each non-unique candidate."""
    with stored(
        _find_duplicate_pairs(rows, [_digest(key) for key in candidates])
    ) as id_pairs:
        agree_sets = _compare_row_pairs(rows, id_pairs, columns)
        duplicate_hash_keys = [
            candidates[index]
            for [index] in id_pairs.select("candidate").distinct().collect()
        ]
    # If all of a candidate's sampled pairs were hash collisions, fall back to grouping by its values.
    for key in duplicate_hash_keys:
        if not any(key <= agree_set for agree_set in agree_sets):
            agree_sets |= _compare_row_pairs(
                rows, _find_duplicate_pairs(rows, [struct(*sorted(key))]), columns
            )
    return agree_sets


def _digest(key: ColumnSet) -> Column:
    """Hash the key columns together with their null flags, since xxhash64 skips nulls."""
    return xxhash64(*sorted(key), *map(isnull, sorted(key)))


def _find_duplicate_pairs(rows: DataFrame, values: list[Column]) -> DataFrame:
    """For each expression in `values`, indexed by `candidate`, sample `pair`s of ids of rows with an equal value."""
    groups = rows.select(
        "id", posexplode(array(*values)).alias("candidate", "value")
    ).groupBy("candidate", "value")
    id_pairs = (
        groups.agg(array(F.min("id"), F.max("id")).alias("pair"))
        .filter("pair[0] < pair[1]")
        .drop("value")
    )
    return top_n_per_group(
        id_pairs, ["candidate"], [xxhash64("pair")], PAIRS_PER_CANDIDATE
    )


def _compare_row_pairs(
    rows: DataFrame, id_pairs: DataFrame, columns: list[str]
) -> set[ColumnSet]:
    joined = rows.join(
        broadcast(id_pairs.select("candidate", "pair", explode("pair").alias("id"))),
        "id",
    )
    row_pairs = joined.groupBy("candidate", "pair").agg(
        collect_list(struct(*columns)).alias("rows")
    )
    return _collect_agree_sets(
        row_pairs.selectExpr("rows[0] AS one", "rows[1] AS other"), columns
    )


def _collect_agree_sets(row_pairs: DataFrame, columns: list[str]) -> set[ColumnSet]:
    def name_if_equal(name: str) -> Column:
        return when(col("one")[name].eqNullSafe(col("other")[name]), name)

    agree_sets_df = row_pairs.select(
        array_compact(array(*map(name_if_equal, columns)))
    ).distinct()
    return {frozenset(names) for [names] in agree_sets_df.collect()}
