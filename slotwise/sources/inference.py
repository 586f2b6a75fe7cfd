"""Schema inference for files with no declared schema, based on a full scan of their records."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from slotwise.functions.numbers import sum_if
from slotwise.functions.parsing import parse_as
from slotwise.operators.joins import join_lookup
from slotwise.operators.unions import union_all
from slotwise.sources.csv_lines import field_text, split_fields
from slotwise.sources.json_lines import explode_members, marked, token_kind
from slotwise.sources.judging import is_blank
from slotwise.sources.manifest import CSV
from slotwise.storage.scratch import stash

COLUMN_TYPES = {
    "date": DateType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
    "string": StringType(),
}

Path = tuple[str, ...]


def infer_records(
    lines: DataFrame, file_format: str, partition_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the columns inferred from well-formed ``lines``, and each line parsed into a ``record`` struct.

    Each column is described by ``path``, ``column_type`` and ``n_filled``, its non-null record count.
    Only paths that become columns are collected to the driver, to build the record schema.
    """
    lines = lines.where(~is_blank())
    if file_format == CSV:
        lines = _attach_headers(lines)
        profile_types = _profile_csv_types
        parse_record = _parse_csv_record
    else:
        profile_types = _profile_json_types
        parse_record = _parse_json_record
    columns = profile_types(lines).select(
        "path", _infer_column_type(partition_column).alias("column_type"), "n_filled"
    )
    path_types = sorted(
        (tuple(column.path), column.column_type) for column in columns.collect()
    )
    schema = _build_nested_schema({(partition_column,): "date"} | dict(path_types))
    record = parse_record(schema).cast(
        _deduplicate_field_names(schema, taken=["load_day"])
    )
    return columns, lines.select("file_id", "line_no", record.alias("record"))


def _attach_headers(lines: DataFrame) -> DataFrame:
    """Split each data line into ``fields`` and attach the column ``names`` from its file's header."""
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        F.transform(split_fields(F.min_by("line_text", "line_no")), field_text).alias(
            "names"
        ),
    )
    return (
        join_lookup(lines, stash(headers), ["file_id"], spread_by="line_no")
        .where(F.col("line_no") > F.col("header_no"))
        .select(
            "file_id",
            "line_no",
            "names",
            split_fields(F.col("line_text")).alias("fields"),
        )
    )


def _parse_csv_record(schema: StructType) -> Column:
    def get_field_by_name(name: str) -> Column:
        return field_text(
            F.get("fields", F.array_position("names", name).cast("int") - 1)
        )

    return F.struct(
        *(parse_as(get_field_by_name(field.name), field.dataType) for field in schema)
    )


def _parse_json_record(schema: StructType) -> Column:
    """Parse JSON lines in permissive mode, which is safe because ``schema`` was inferred from the same lines."""
    unused_column_name = "_" + "".join(schema.names)
    return F.from_json(
        "line_text", schema, {"columnNameOfCorruptRecord": unused_column_name}
    )


def _profile_csv_types(records: DataFrame) -> DataFrame:
    cells = records.select(F.inline(F.arrays_zip("names", "fields"))).withColumn(
        "text", field_text(F.col("fields"))
    )
    type_precedence = ("bigint", "double", "boolean", "string")
    type_matches = [
        F.when(parse_as(F.col("text"), COLUMN_TYPES[dtype]).isNotNull(), dtype)
        for dtype in type_precedence
    ]
    return _aggregate_type_counts(
        cells.withColumns(
            {"path": F.array("names"), "kind": F.coalesce(*type_matches), "n": F.lit(1)}
        )
    )


def _profile_json_types(lines: DataFrame) -> DataFrame:
    """Profile the value types at each leaf path, processing one nesting level per pass.

    Only the first pass scans the lines. Later passes expand each distinct nested object once, and only
    for paths whose values are all objects. A path that mixes objects with other types stays one string column.
    """
    leaf_profiles = []
    root_path = F.array().cast("array<string>")
    objects = lines.select(
        root_path.alias("path"),
        marked(F.col("line_text")).alias("object"),
        F.lit(1).alias("n"),
    )
    while True:
        token = F.col("token")
        level_counts = stash(
            explode_members(objects, "object")
            .groupBy(
                F.array_append("path", F.col("name")).alias("path"),
                token_kind(token).alias("kind"),
                F.when(token.startswith("{"), token).alias("object"),
            )
            .agg(F.sum("n").alias("n"))
        )
        path_profiles = _aggregate_type_counts(level_counts)
        is_struct = F.col("kinds") == F.lit(["object"])
        leaf_profiles.append(path_profiles.where(~is_struct))
        struct_paths = path_profiles.where(is_struct).select("path")
        if struct_paths.isEmpty():
            return union_all(leaf_profiles)
        objects = join_lookup(
            level_counts.where(F.col("kind") == "object").drop("kind"),
            struct_paths,
            ["path"],
            spread_by="object",
        )


def _aggregate_type_counts(type_counts: DataFrame) -> DataFrame:
    """Return the distinct value types (``kinds``) and non-null value count (``n_filled``) per path."""
    distinct_types = F.sort_array(F.collect_set("kind"))
    non_null_count = sum_if(F.col("kind").isNotNull(), F.col("n"))
    return stash(
        type_counts.groupBy("path").agg(
            distinct_types.alias("kinds"), non_null_count.alias("n_filled")
        )
    )


def _infer_column_type(partition_column: str) -> Column:
    return (
        F.when(F.col("path") == F.lit([partition_column]), "date")
        .when(F.col("kinds") == F.lit(["bigint", "double"]), "double")
        .when(F.size("kinds") == 1, F.get("kinds", 0))
        .otherwise("string")
    )


def _build_nested_schema(path_types: dict[Path, str]) -> StructType:
    subtrees = defaultdict(dict)
    for (name, *subpath), dtype in path_types.items():
        subtrees[name][tuple(subpath)] = dtype
    fields = {
        name: (
            COLUMN_TYPES[subtree[()]]
            if () in subtree
            else _build_nested_schema(subtree)
        )
        for name, subtree in subtrees.items()
    }
    return StructType([StructField(*field) for field in fields.items()])


def _deduplicate_field_names(
    schema: StructType, taken: Sequence[str] = ()
) -> StructType:
    """Append underscores to field names that would collide under Spark's case-insensitive resolution."""
    used_names = {"", *taken}
    renamed_schema = StructType()
    for field in schema:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renamed_schema.add(
            name,
            (
                _deduplicate_field_names(field.dataType)
                if isinstance(field.dataType, StructType)
                else field.dataType
            ),
        )
    return renamed_schema
