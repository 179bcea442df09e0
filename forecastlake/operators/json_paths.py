"""Extract paths and value types from JSON documents with an unknown schema."""

import json
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    str: "string",
    int: "long",
    float: "double",
    bool: "boolean",
    type(None): "null",
}


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _extract_path_types(text: str | None) -> str | None:
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None

    types_by_path = defaultdict(set)
    stack = [(name, [value]) for name, value in document.items()]
    while stack:
        path, values = stack.pop()
        types = set(map(type, values))
        types_by_path[path].update(_JSON_TYPE_NAMES[value_type] for value_type in types)
        if dict in types:
            objects = [value for value in values if type(value) is dict]
            for name in set().union(*objects):
                stack.append(
                    (f"{path}.{name}", [obj[name] for obj in objects if name in obj])
                )
        if list in types:
            elements = [
                element for value in values if type(value) is list for element in value
            ]
            if elements:
                stack.append((f"{path}[]", elements))
    return json.dumps(
        {path: sorted(types_by_path[path]) for path in sorted(types_by_path)}
    )


def outline(json_col: Column | str) -> Column:
    """Return a JSON map of a document's paths to value types, or null if it is not a JSON object.

    Paths join field names with dots and append ``[]`` for array elements. This uses a Python UDF
    because Spark's schema inference merges the types within an array, which hides conflicts.
    """

    def extract_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_path_types(text.as_py()) for text in texts], pa.string()
        )

    return F.arrow_udf(extract_outlines, "string")(json_col)


def count_paths(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return rows of ``path``, ``kinds`` and ``documents``, counting each document once per path.

    Most documents share an ``outline``, so they are aggregated before their paths are exploded.
    """
    outline_counts = df.groupBy(*per, "outline").agg(F.count("*").alias("documents"))
    paths = F.explode(F.from_json("outline", "MAP<STRING, ARRAY<STRING>>"))
    return outline_counts.select(*per, paths.alias("path", "kinds"), "documents")
