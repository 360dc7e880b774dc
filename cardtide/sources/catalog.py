"""Register results as temporary or permanent SQL views."""

from pyspark.sql import DataFrame

from cardtide.sources.table import Table


def publish_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_permanent_view(database: str, name: str, table: Table) -> DataFrame:
    """Create or replace a permanent view for other sessions and dashboards. ``table`` must come from one full write."""
    column_types = {
        _quote_identifier(column): dtype for column, dtype in table.read().dtypes
    }
    data_path = table.whole_folder()
    if data_path:
        query = f"SELECT {', '.join(column_types)} FROM parquet.{_quote_identifier(data_path)}"
    else:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        query = f"SELECT {null_columns} WHERE false"
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
    )
    return table.spark.table(f"{_quote_identifier(database)}.{_quote_identifier(name)}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
