"""Reports, published both as tables for downstream jobs and as CSV exports for end users."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverledger.sources.store import Draft, Store


@dataclass(frozen=True)
class Report:
    """The table ``name`` and its sorted export ``<name>.csv``, which drops ``omitted`` columns."""

    name: str
    order_by: Sequence[str] = ()
    omitted: Sequence[str] = ()

    def csv_path(self, store: Store) -> str:
        return f"{store.root}/{self.name}.csv"

    def write(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Overwrite the table and its export, evaluating ``df`` once. Return the stored rows."""
        stored_df = draft.replace(self.name, df)
        draft.export(f"{self.name}.csv", stored_df.drop(*self.omitted), self.order_by)
        return stored_df

    def publish(self, store: Store, df: DataFrame) -> DataFrame:
        """Run :meth:`write` in its own commit, publishing a new version."""
        with store.commit() as draft:
            return self.write(draft, df)
