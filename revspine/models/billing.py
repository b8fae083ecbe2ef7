"""All models over one set of raw tables, as lazy DataFrames."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revspine.defaults import AS_OF
from revspine.models import bronze, gold, monthly, silver
from revspine.sources.inputs import read_source

# In dependency order: every model comes after its inputs.
VIEW_MODELS = (*bronze.MODELS, *silver.MODELS, *monthly.MODELS)
MODELS = {model.name: model for model in (*VIEW_MODELS, *gold.MODELS)}


class Billing:
    """Resolves raw tables and models by name, e.g. ``billing["fct_invoice"]``.

    Nothing is computed or materialized until an action runs, so Spark prunes any part of a
    model that a query does not use.
    """

    def __init__(self, read_raw: Callable[[str], DataFrame], as_of: date = AS_OF):
        self.as_of = as_of
        self._read_raw = read_raw
        self._relations: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, as_of: date = AS_OF
    ) -> "Billing":
        """Create the models over a directory of raw Parquet tables."""
        return cls(partial(read_source, spark, source_dir), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._relations:
            model = MODELS.get(name)
            if model is None:
                self._relations[name] = self._read_raw(name)
            else:
                self._relations[name] = model.over(
                    *(self[source] for source in model.inputs), as_of=self.as_of
                )
        return self._relations[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override the relation's definition with ``df``, such as a materialized table."""
        self._relations[name] = df

    def invoice_records(self) -> DataFrame:
        """Return invoices with the bronze schema, for computations that are insensitive to duplicate rows."""
        return self["stg_raw_invoices"]

    def mrr_steps(self) -> DataFrame:
        """Return the account-month fact in sparse form."""
        return monthly.mrr_steps(self["fct_subscription"], self.as_of)

    def mrr_movements(self) -> DataFrame:
        """Return at least the account-months in which MRR changed, without generating the months in between."""
        return self.mrr_steps().withColumnRenamed("valid_from", "month_start")
