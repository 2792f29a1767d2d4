"""Register stored tables in the Spark SQL catalog.

Each table is published as a view that exposes only its public columns. The view reads an external table in
``<schema>_storage`` with one partition per slice, so dropping the view or the table never deletes data.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import quoted
from tillhouse.sources.layout import cluster_by_range
from tillhouse.sources.stored import SLICE_COLUMN, StoredTable

_OWNER_TAG = "maintained_by"
_OWNER = "tillhouse"


def create_schemas(spark: SparkSession, schemas: Iterable[str], base_dir: str) -> None:
    """Create any missing schemas and their storage schemas, each with its own empty location under ``base_dir``."""
    for schema in schemas:
        for name in (schema, _storage(schema)):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION {_quote_sql_string(f'{base_dir}/{name}')}"
                f" WITH PROPERTIES ({_format_properties({})})"
            )


def drop_schemas(spark: SparkSession, schemas: Iterable[str]) -> None:
    """Drop the views and tables that this library published in the schemas, then the schemas that it created.

    Tables owned by others are preserved, along with any schema that contains them. Missing schemas are skipped.
    """
    for schema in schemas:
        _drop_schema(spark, quoted(schema), "VIEW")
        _drop_schema(spark, quoted(_storage(schema)), "TABLE")


def publish_table(
    table: StoredTable,
    schema: str,
    name: str,
    comment: str,
    tags: Mapping[str, str],
    select_exprs: Sequence[str] | None = None,
) -> None:
    """Publish the table's current version as the view ``schema.name``, exposing ``select_exprs`` or all columns."""
    spark = table.spark
    view, storage_table = (
        f"{quoted(schema_name)}.{quoted(name)}"
        for schema_name in (schema, _storage(schema))
    )
    tags = {**tags, "stored_at": table.uri, "stored_version": str(table.version)}
    published_tags = _get_owned_table_tags(spark, view)
    if tags.items() <= published_tags.items():
        return

    published_version = (
        int(published_tags["stored_version"])
        if published_tags.get("stored_at") == table.uri
        else None
    )
    slices = (
        None
        if published_version is None
        else table.slices_added(after=published_version)
    )
    storage_exists = bool(_get_owned_table_tags(spark, storage_table))
    if slices is None or not storage_exists:
        slices = table.slices
        if storage_exists:
            spark.sql(f"DROP TABLE {storage_table}")
        spark.sql(
            f"CREATE TABLE {storage_table} ({table.schema.toDDL()}) USING parquet PARTITIONED BY ({SLICE_COLUMN} BIGINT)"
            f" LOCATION {_quote_sql_string(table.uri)} TBLPROPERTIES ({_format_properties({})})"
        )
    if slices:
        partitions = (
            f"PARTITION ({SLICE_COLUMN} = {slice_id}) LOCATION {_quote_sql_string(path)}"
            for slice_id, path in slices.items()
        )
        spark.sql(
            f"ALTER TABLE {storage_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_sql_string(comment)} TBLPROPERTIES ({_format_properties(tags)})"
        f" AS SELECT {', '.join(select_exprs or map(quoted, table.schema.names))} FROM {storage_table}"
    )


def materialize(
    df: DataFrame,
    path: str,
    schema: str,
    name: str,
    comment: str,
    tags: Mapping[str, str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, publish it, and return the published table."""
    table = StoredTable(df.sparkSession, path)
    table.replace(cluster_by_range(df, cluster_by))
    publish_table(table, schema, name, comment, tags)
    return df.sparkSession.table(f"{quoted(schema)}.{quoted(name)}")


def _storage(schema: str) -> str:
    return f"{schema}_storage"


def _drop_schema(spark: SparkSession, schema: str, object_type: str) -> None:
    if not spark.catalog.databaseExists(schema):
        return
    catalog_entries = spark.sql(f"SHOW TABLES IN {schema}").collect()
    tables = [
        f"{schema}.{quoted(table.tableName)}"
        for table in catalog_entries
        if not table.isTemporary
    ]
    owned_tables = [
        name
        for name in tables
        if _get_table_tags(spark, name).get(_OWNER_TAG) == _OWNER
    ]
    for name in owned_tables:
        spark.sql(f"DROP {object_type} {name}")
    schema_info = dict(spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").collect())
    if owned_tables == tables and f"({_OWNER_TAG},{_OWNER})" in schema_info.get(
        "Properties", ""
    ):
        spark.sql(f"DROP SCHEMA {schema} RESTRICT")


def _get_owned_table_tags(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    """Return a table's or view's tags, or an empty dict if it does not exist. Raise if this library does not own it."""
    if not spark.catalog.tableExists(qualified_name):
        return {}
    tags = _get_table_tags(spark, qualified_name)
    if tags.get(_OWNER_TAG) != _OWNER:
        raise ValueError(f"{qualified_name} exists and belongs to someone else")
    return tags


def _get_table_tags(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())


def _format_properties(tags: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in {**tags, _OWNER_TAG: _OWNER}.items()
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
