"""gapwise: harmonise and reconcile indicator time series from independent feeds on Spark.

Two feeds describe the same countries: modelled annual **estimates** (feed ``who``) and occasional
**survey** measurements (feed ``dhs``) whose value for year Y covers a recall window of the years
before Y. The library lands raw API records as dated snapshots, types them into staging tables,
conforms both feeds into one fact table, gates that table on data-quality rules, and measures the gap
between surveys and estimates under same-year, shifted and trailing-window alignment.

Every operator is a function from DataFrames to DataFrames built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the joins.
"""

from gapwise.config import Defaults

__all__ = ["Defaults"]
