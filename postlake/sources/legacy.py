"""Migration of archives whose nested cells are Python literal text.

Older exports stored nested values (geo, attachments, entities, references)
as the text of Python literals: single quotes, True/False/None. Spark's
JSON reader cannot read that reliably, so one vectorised Python pass turns
each literal into JSON text, and ``from_json`` with the declared type turns
that into typed columns. A cell that is not a valid literal becomes null;
the job does not fail. The typed table is written as Parquet.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from postlake.sources.pages import POST

NESTED = ("geo", "attachments", "entities", "referenced_tweets")


def _literal_to_json(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, allow_nan=True)
    except (TypeError, ValueError):
        return None


@pandas_udf(StringType())
def literal_to_json(cells: pd.Series) -> pd.Series:
    """Python literal text to JSON text, per Arrow batch; invalid is null."""
    return cells.map(_literal_to_json)


def parse_literal(col: str, data_type) -> F.Column:
    """A literal-text column as a typed column; anything but a literal of a
    matching shape becomes null."""
    return F.from_json(literal_to_json(F.col(col)), data_type.simpleString(), {"mode": "PERMISSIVE"})


def migrate(spark: SparkSession, legacy_rows: DataFrame, output: str, nested=NESTED) -> DataFrame:
    """Parse the literal columns with the post schema's types, write the
    typed table to ``output`` as Parquet and read it back."""
    types = {f.name: f.dataType for f in POST.fields}
    cols = [parse_literal(c, types[c]).alias(c) if c in nested else F.col(c) for c in legacy_rows.columns]
    typed = legacy_rows.select(*cols)
    typed.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
