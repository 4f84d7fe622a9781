"""Privacy jobs: write PII-masked extracts and process account erasure requests."""

from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.operators.privacy import (
    accounts_to_erase,
    erasure_join_condition,
    mask_pii,
    drop_erased_accounts,
)
from txwatch.schemas import TRANSACTION_FIELDS
from txwatch.session import run_concurrently
from txwatch.sources.lake import Lake, Table
from txwatch.workspace import short_lived

MASKED_EXTRACT = "extracts/masked_transactions"
ERASED = "erased"

# Input tables that contain account holders' personal data.
PERSONAL_TABLES = ("transactions", "accounts", "account_changes")


def write_masked_extract(transactions: DataFrame, salt: str, lake: Lake) -> DataFrame:
    """Write the transactions with PII columns masked. The salt is never persisted."""
    return lake.save(
        MASKED_EXTRACT, mask_pii(transactions.select(*TRANSACTION_FIELDS), salt)
    )


def erase(
    tables: Mapping[str, DataFrame], requests: DataFrame, lake: Lake
) -> dict[str, DataFrame]:
    """Write a copy of each table without the requested accounts, and return the copies keyed by table name.

    The source tables are not modified, so erasure is only complete once their owner has deleted them and
    any files reported by ``lingering_files``.
    """
    erased_accounts = accounts_to_erase(requests)
    copies = lake.save_all(
        {
            f"{ERASED}/{name}": drop_erased_accounts(df, erased_accounts)
            for name, df in tables.items()
        }
    )
    return dict(zip(tables, copies))


@short_lived()
def erase_in_place(requests: DataFrame, lake: Lake) -> None:
    """Delete the requested accounts from every lake table, including the streams' pending rows and state.

    Rows are matched on ``account_id`` and raw messages on their key. Only files with a matching row are
    rewritten. Stop the lake's streams first; afterwards they resume from their checkpoints. Keep file-based
    topics outside the lake, because a stream would ingest their rewritten files as new data.
    """
    accounts = accounts_to_erase(requests)
    run_concurrently(
        lake.spark,
        (
            partial(table.delete, accounts, cond)
            for table, cond in _personal_tables(lake)
        ),
    )


@short_lived()
def lingering_files(requests: DataFrame, lake: Lake) -> list[str]:
    """List stale files from earlier runs that contain a requested account. The lake owner must delete them."""
    accounts, matches = accounts_to_erase(requests), []
    for table, cond in _personal_tables(lake):
        if stale_files := table.leftovers():
            df = (
                lake.spark.read.schema(table.read().schema)
                .parquet(*stale_files)
                .select("*", "_metadata.file_path")
            )
            matches += (
                df.join(accounts, cond, "left_semi")
                .select("file_path")
                .distinct()
                .collect()
            )
    return sorted(unquote(row.file_path) for row in matches)


def _personal_tables(lake: Lake) -> Iterator[tuple[Table, Column]]:
    """Yield each table that contains account data, with its join condition against ``accounts_to_erase``."""
    for table in map(lake.table, lake.table_names()):
        columns = table.read().columns
        if join_key := next(
            (name for name in ("account_id", "msg_key") if name in columns), None
        ):
            yield table, erasure_join_condition(F.col(join_key).cast("string"))
