"""Streaming discharge counts with corrections, which may move a stay between groups.

A streaming aggregation can only add, but a correction also needs a retraction. The precedence and
group of each stay's current record are therefore kept in disk-backed state, keyed by blocks of
consecutive ids. Each micro-batch reads only the affected blocks and emits count deltas. Counts are
committed under the batch id, so each batch is applied exactly once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from vitalake.domain import CIRCULATORY_PREFIX, MEN, STRATUM_COLUMNS, UNKNOWN_SEX, WOMEN
from vitalake.functions.ages import AGE_BANDS
from vitalake.functions.sqltext import to_sql_literals
from vitalake.incremental.stays import PRECEDENCE_COLUMNS, STAY_KEY, with_origin
from vitalake.plans.discharges import label_stays, parse_stays
from vitalake.sources.catalogs import Catalogs, load_catalogs
from vitalake.storage.versions import VersionedTables
from vitalake.storage.workspace import new_scratch_path
from vitalake.streaming.replay import replay
from vitalake.streaming.runtime import start, state_on_disk
from vitalake.streaming.totals import RunningTotals

CURRENT_COUNTS = "current_discharge_counts"

_IDS_PER_BLOCK = 2048

# A Python worker buffers state updates until it has emitted a full Arrow batch. Each block
# therefore emits at least one row per this many stays, padding with rows of zeros if needed.
_STAYS_PER_ROW = 16

# The state is an integer matrix with these columns. Labels are encoded as 1-based indexes into the
# arrays below, and entity 0 marks a stay that is excluded from the counts.
_STATE_COLUMNS = ["id", *PRECEDENCE_COLUMNS, *STRATUM_COLUMNS]
_SEXES_ARRAY_SQL = f"array({to_sql_literals([MEN, WOMEN, UNKNOWN_SEX])})"
_AGE_BANDS_ARRAY_SQL = f"array({to_sql_literals(AGE_BANDS)})"
_COUNT_DELTA_SCHEMA = (
    "entidad int, anio int, sexo int, rango_edad int, total_egresos long"
)

# Raw string columns that determine whether a circulatory stay is counted, and in which group.
_RAW_GROUP_COLUMNS = ("egreso", "ingre", "edad", "cveedad", "entidad", "sexo")


def start_current_counts(
    records: DataFrame,
    reloads: DataFrame,
    catalogs: Catalogs,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains circulatory stay counts, using each stay's latest record."""
    totals = RunningTotals(
        records.sparkSession, output_dir, CURRENT_COUNTS, STRATUM_COLUMNS
    )
    combined_df = with_origin(records, first_load=True).unionByName(
        with_origin(reloads, first_load=False)
    )
    state_rows_df = _build_state_rows(combined_df, catalogs)
    deltas_df = (
        state_rows_df.mapInPandas(_deduplicate_stays, state_rows_df.schema)
        .groupBy("source_name", "block")
        .applyInPandasWithState(
            _move, _COUNT_DELTA_SCHEMA, "stays binary", "update", "NoTimeout"
        )
        .where("entidad > 0")
        .selectExpr(
            "entidad",
            "anio",
            f"get({_SEXES_ARRAY_SQL}, sexo - 1) AS sexo",
            f"get({_AGE_BANDS_ARRAY_SQL}, rango_edad - 1) AS rango_edad",
            "total_egresos",
        )
    )
    writer = deltas_df.writeStream.outputMode("update").foreachBatch(totals.add)
    with state_on_disk(records.sparkSession):
        return start(writer, output_dir, interval)


def stream_current_discharge_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored discharges and reloads as streams and return the corrected counts."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    start_query = partial(
        start_current_counts, catalogs=load_catalogs(spark, tables_dir, "sexo")
    )
    replay(
        spark, tables_dir, ["discharges", "discharge_reloads"], start_query, output_dir
    )
    return VersionedTables(spark, output_dir).read(CURRENT_COUNTS)


def _build_state_rows(records: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Project each record with a non-null id to its source, block and state columns.

    Non-circulatory records are kept because they can supersede circulatory ones, but their group
    columns don't need parsing.
    """
    is_circulatory = F.col("afecprin").startswith(CIRCULATORY_PREFIX)
    masked_df = records.withColumns(
        {name: F.when(is_circulatory, F.col(name)) for name in _RAW_GROUP_COLUMNS}
    )
    stays_df = label_stays(parse_stays(masked_df), catalogs, ["sexo"]).where(
        "id IS NOT NULL"
    )
    return stays_df.selectExpr(
        *STAY_KEY,
        f"id DIV {_IDS_PER_BLOCK} AS block",
        "unix_date(snapshot_date) AS snapshot_date",
        "int(first_load) AS first_load",
        "line_no",
        f"if(is_usable AND startswith(afecprin, '{CIRCULATORY_PREFIX}'), entidad, 0) AS entidad",
        "anio",
        f"array_position({_SEXES_ARRAY_SQL}, sexo) AS sexo",
        f"array_position({_AGE_BANDS_ARRAY_SQL}, rango_edad) AS rango_edad",
    ).fillna(0)


def _deduplicate_stays(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest record per stay in each Arrow batch, so a hot key can't overload one task."""
    for pdf in parts:
        yield pdf.sort_values(list(PRECEDENCE_COLUMNS)).drop_duplicates(
            list(STAY_KEY), keep="last"
        )


def _move(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming stays into the block's state and yield the count delta for each group."""
    old_state = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, len(_STATE_COLUMNS)
    )
    new_state = old_state
    for pdf in arrivals:
        records = np.vstack([new_state, pdf[_STATE_COLUMNS].to_numpy(np.int64)])
        records = records[np.lexsort(records.T[::-1])]
        new_state = records[np.append(np.diff(records[:, 0]) != 0, True)]
    state.update((new_state.tobytes(),))
    deltas = _compute_count_deltas(old_state, new_state)
    num_padding_rows = max(len(new_state) // _STAYS_PER_ROW + 1 - len(deltas), 0)
    yield pd.DataFrame(
        np.pad(deltas, [(0, num_padding_rows), (0, 0)]),
        columns=[*STRATUM_COLUMNS, "total_egresos"],
    )


def _compute_count_deltas(old_state: np.ndarray, new_state: np.ndarray) -> np.ndarray:
    """Return each group whose stay count changed between the two states, with its delta.

    Deltas are pre-aggregated here because returning rows from Python to Spark costs far more.
    """
    group_keys = np.vstack([old_state, new_state])[:, -len(STRATUM_COLUMNS) :]
    deltas = np.column_stack(
        [group_keys, np.repeat([-1, 1], [len(old_state), len(new_state)])]
    )
    deltas = deltas[group_keys[:, 0] > 0]
    deltas = deltas[np.lexsort(deltas.T[:-1])]
    group_starts = np.flatnonzero(
        np.diff(deltas[:, :-1], axis=0, prepend=0).any(axis=1)
    )
    net_deltas = np.add.reduceat(deltas[:, -1], group_starts)
    return np.column_stack([deltas[group_starts, :-1], net_deltas])[net_deltas != 0]
