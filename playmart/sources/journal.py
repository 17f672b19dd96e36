"""Append-only journals of numbered JSON entries that record job history and persist independently of any table."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.frames import create_literal_df
from playmart.schemas import to_ddl
from playmart.sources.storage import StoragePath


class Journal:
    """A directory with one small file per entry. Entries are atomic and immutable, so adding one can act as a commit."""

    def __init__(self, spark: SparkSession, folder: StoragePath):
        self._spark = spark
        self._entries = folder / "entries"
        self._draft = folder / "draft"

    def __len__(self) -> int:
        return self._entries.count_children()

    def add(self, **entry: object) -> None:
        """Append an entry with the next sequential `entry_no`, starting at 1."""
        entry_no = len(self) + 1
        self._draft.write_text(json.dumps({**entry, "entry_no": entry_no}))
        self._draft.rename(self._file(entry_no))

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there are no entries."""
        return (
            json.loads(self._file(entry_no).read_text())
            if (entry_no := len(self))
            else {}
        )

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Read all entries as a DataFrame with `entry_no` and the given columns."""
        schema = {"entry_no": "bigint", **columns}
        if not len(self):
            return create_literal_df(self._spark, schema, [])
        return self._spark.read.schema(to_ddl(schema)).json(str(self._entries))

    def _file(self, entry_no: int) -> StoragePath:
        return self._entries / f"{entry_no:09}.json"
