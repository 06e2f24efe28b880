"""Plans for lake object inventory, header validation and schema discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs import inventory, schemas
from lakestage.plans import sql
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.objects import store_unescaped_objects
from lakestage.sources.tables import read_table


def list_dataset_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List all objects in the immunization dataset, including empty and hidden ones."""
    objects_df = read_table(spark, tables_dir, "lake_objects")
    return inventory.list_objects(objects_df, registry.IMMUNIZATION_PREFIX)


LIST_DATASET_FILES_SQL = f"""
SELECT object_key[length('bronzehealth/Immunization/') + 1:] AS relative_path,
    strlen(content) AS size_bytes, last_modified, {sql.IS_DATA_FILE} AS is_data_file
FROM lake_objects
WHERE starts_with(object_key, 'bronzehealth/Immunization/')
"""


def inventory_lake_folders(
    spark: SparkSession, tables_dir: str, prefix: str = f"{registry.BRONZE}/"
) -> DataFrame:
    """Write the objects as files, save the file listing, and aggregate it by folder."""
    lake = Lake.scratch(spark)
    objects_df = read_table(spark, tables_dir, "lake_objects")
    store_unescaped_objects(
        objects_df.filter(F.col("object_key").startswith(prefix)), lake
    )
    listing_dataset = Lake.scratch(spark).dataset(registry.AUDIT, "Objects", PARQUET)
    listing_dataset.replace(inventory.list_stored_files(lake, prefix))
    return inventory.summarize_folders(listing_dataset.read(), prefix)


INVENTORY_LAKE_FOLDERS_SQL = f"""
WITH stored AS (
    SELECT string_split(object_key, '/') AS segments, strlen(content) AS size,
        {sql.IS_DATA_FILE} AS is_data_file
    FROM lake_objects AS candidate
    WHERE starts_with(object_key, 'bronzehealth/') AND NOT list_has_any(segments, ['', '.', '..'])
        AND NOT EXISTS (
            FROM lake_objects WHERE starts_with(object_key, candidate.object_key || '/')))
SELECT array_to_string(segments[:depth], '/') || '/' AS folder, depth::INT AS depth,
    count(*) AS objects, count(*) FILTER (size = 0) AS empty_objects,
    count(*) FILTER (segments[-1][1] IN ('_', '.')) AS hidden_objects,
    count(*) FILTER (is_data_file) AS data_files,
    sum(size)::BIGINT AS size_bytes, max(size) AS largest_bytes
FROM (SELECT *, unnest(range(1, len(segments))) AS depth FROM stored)
GROUP BY 1, 2
"""


def count_dataset_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the objects, bytes, header layouts and parsed records in each dataset."""
    return inventory.summarize_datasets(read_table(spark, tables_dir, "lake_objects"))


COUNT_DATASET_RECORDS_SQL = f"""
WITH {sql.upload_ctes()}
SELECT split_part(object_key, '/', 1) AS domain, split_part(object_key, '/', 2) AS dataset,
    count(*) AS objects, sum(strlen(content))::BIGINT AS size_bytes,
    max(last_modified) AS last_modified, count(header) AS data_files,
    coalesce(sum(len(body)), 0)::BIGINT AS records,
    count(DISTINCT header) FILTER (len(header) > 0) AS layouts
FROM lake_objects LEFT JOIN files USING (object_key)
WHERE len(string_split(object_key, '/')) >= 3
GROUP BY 1, 2
"""


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate uploads, whose records would be double-counted during consolidation."""
    return inventory.find_duplicate_uploads(
        read_table(spark, tables_dir, "lake_objects")
    )


DUPLICATE_UPLOADS_SQL = f"""
SELECT object_key,
    first_value(object_key) OVER (copies ORDER BY last_modified, object_key) AS original_key,
    count(*) OVER copies AS group_size, strlen(content) AS size_bytes
FROM lake_objects
WHERE {sql.IS_DATA_FILE} AND len(string_split(object_key, '/')) >= 3
WINDOW copies AS (PARTITION BY string_split(object_key, '/')[:2], content)
QUALIFY object_key <> original_key
"""


def crawl_lake_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover each dataset's merged schema from its files, and save the schemas as a table."""
    objects_df = read_table(spark, tables_dir, "lake_objects", spread=True)
    schema_dataset = Lake.scratch(spark).dataset(
        "catalog", "Discovered_Columns", PARQUET
    )
    schema_dataset.replace(schemas.discover_schemas(objects_df))
    return schema_dataset.read()


CRAWL_LAKE_SCHEMAS_SQL = f"""
WITH {sql.upload_ctes()},
sightings AS (
    SELECT table_name, object_key,
        unnest(header) AS column_name, unnest(range(len(header))) AS place
    FROM files WHERE len(segments) >= 3),
names AS (
    SELECT table_name, column_name,
        row_number() OVER (PARTITION BY table_name ORDER BY min((object_key, place)))::INT
            AS ordinal
    FROM sightings WHERE column_name <> '' GROUP BY table_name, column_name),
sound AS (SELECT * FROM records WHERE len(segments) >= 3 AND len(fields) <= len(header)),
cells AS (
    SELECT names.*, record_no, {sql.present("fields[list_position(header, column_name)]")} AS value
    FROM names LEFT JOIN sound USING (table_name))
SELECT table_name, column_name, ordinal,
    {sql.inferred_type("value", "count(record_no)")} AS data_type, count(value) AS non_null
FROM cells
GROUP BY table_name, column_name, ordinal
"""


def file_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find columns whose inferred type differs across uploads, causing mixed types in a union."""
    objects_df = read_table(spark, tables_dir, "lake_objects", spread=True)
    return schemas.find_type_conflicts(objects_df, registry.IMMUNIZATION_PREFIX)


FILE_TYPE_CONFLICTS_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)},
cells AS (
    SELECT object_key, column_name,
        {sql.present("fields[list_position(header, column_name)]")} AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)),
typed AS (
    SELECT object_key, column_name, {sql.inferred_type("value")} AS data_type
    FROM cells GROUP BY object_key, column_name)
SELECT column_name, data_type, count(*) AS files, min(object_key) AS first_object_key
FROM typed
GROUP BY column_name, data_type
QUALIFY count(*) OVER (PARTITION BY column_name) > 1
"""


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each header's drift from its declared schema, which can misalign positional reads."""
    return schemas.validate_headers(
        read_table(spark, tables_dir, "lake_objects"),
        read_table(spark, tables_dir, "catalog_columns"),
    )


HEADER_DRIFT_REPORT_SQL = f"""
WITH {sql.upload_ctes()},
declared AS (
    SELECT table_name, list(column_name ORDER BY column_name) AS names,
        list(ordinal ORDER BY column_name) AS ordinals
    FROM catalog_columns GROUP BY table_name),
compared AS (
    SELECT *, list_filter(header, lambda name, n: list_position(header, name) = n) AS firsts,
        [ordinals[list_position(names, name)] FOR name IN firsts IF name IN names] AS found
    FROM files JOIN declared USING (table_name))
SELECT object_key, table_name,
    [name FOR name IN names IF name NOT IN header] AS missing_columns,
    list_sort([name FOR name IN firsts IF name NOT IN names]) AS unknown_columns,
    list_sort(list_distinct(list_filter(header, lambda name, n: list_position(header, name) < n)))
        AS repeated_columns,
    found <> list_sort(found) AS reordered,
    len(missing_columns || unknown_columns || repeated_columns) = 0 AND NOT reordered AS conforms
FROM compared
"""


def resolve_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign unique names to duplicate and blank inbox header fields so that no column is lost."""
    objects_df = read_table(spark, tables_dir, "lake_objects", spread=True)
    return schemas.profile_header_fields(objects_df, registry.INBOX_PREFIX)


RESOLVE_HEADER_NAMES_SQL = f"""
WITH {sql.upload_ctes(registry.INBOX_PREFIX)},
named AS (
    SELECT *, coalesce(nullif(raw_name, ''), 'Unnamed: ' || place) AS base
    FROM (SELECT *, unnest(header) AS raw_name, unnest(range(len(header))) AS place FROM files)),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY object_key, base ORDER BY raw_name = '', place) - 1 AS nth
    FROM named)
SELECT object_key, place::INT AS "position", raw_name,
    CASE WHEN nth = 0 THEN base ELSE
        [base || '.' || n FOR n IN range(1, len(header) + 1) IF base || '.' || n NOT IN header][nth]
        END AS column_name,
    len(list_filter(body, lambda line: line[place + 1] <> '')) AS filled
FROM numbered
"""
