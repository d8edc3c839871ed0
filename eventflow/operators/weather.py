"""Weather API responses: acceptance rules and the typed reading.

A response is accepted when its status is 200 and its body is one JSON object
with an integer ``id``, a string ``name``, a ``weather`` array whose elements
each carry an integer ``id`` and string ``main``, ``description`` and
``icon``, and a ``main`` object with ``temp``, ``pressure``, ``humidity``,
``temp_min`` and ``temp_max``.  Numbers may be JSON numbers or numeric
strings; whole-number fields accept 1012, 1012.0 and "1012" but refuse
fractions.  ``wind`` is optional, and so are its ``speed`` and ``deg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.times import timestamp_or_null

_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"

# Every number is read as text: a JSON number keeps its literal form, a JSON
# string its content, so "1012", 1012 and 1012.0 are all readable numbers.
# Members that must be strings keep their JSON type.
BODY_SCHEMA = (
    "id string, name variant, dt string, "
    "weather array<struct<id: string, main: variant, description: variant, icon: variant>>, "
    "main struct<temp: string, pressure: string, humidity: string, temp_min: string, temp_max: string>, "
    "wind struct<speed: string, deg: string>"
)


def _number(text: Column, whole: bool, sql_type: str) -> Column:
    """The typed value of a number's text; NULL if it cannot be read or held."""
    double = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if whole:
        return F.when(double == F.rint(double), text.try_cast("decimal(38,10)").try_cast(sql_type))
    value = double.try_cast(sql_type)
    return F.when(F.abs(value) < float("inf"), value)


def _string(value: Column) -> Column:
    """A JSON string's content; NULL for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


class _Field:
    """One numeric leaf: presence, readability and the typed value."""

    def __init__(self, text: Column, whole: bool, sql_type: str):
        self.value = _number(text, whole, sql_type)
        self.present = text.isNotNull()
        self.bad = self.present & self.value.isNull()


def parse_responses(polls: DataFrame) -> DataFrame:
    """Every poll with its outcome and typed fields.

    Adds ``reject_reason`` (http_status, bad_json, missing_field, bad_number or
    NULL), the flat reading fields and the nested ``weather``, ``main`` and
    ``wind`` structs; typed fields are NULL for rejected polls.  The body is
    checked to be one JSON object once, then read with one ``from_json``.
    """
    is_obj = J.is_object(J.parse_exact(F.col("body")))
    df = polls.withColumn("_is_obj", is_obj).withColumn(
        "_b", F.when(F.col("_is_obj"), F.from_json(F.col("body"), BODY_SCHEMA)))
    b = F.col("_b")
    fid = _Field(b["id"], True, "bigint")
    temp = _Field(b["main"]["temp"], False, "float")
    pressure = _Field(b["main"]["pressure"], True, "int")
    humidity = _Field(b["main"]["humidity"], True, "int")
    tmin = _Field(b["main"]["temp_min"], False, "float")
    tmax = _Field(b["main"]["temp_max"], False, "float")
    speed = _Field(b["wind"]["speed"], False, "float")
    deg = _Field(b["wind"]["deg"], True, "int")
    dt = _Field(b["dt"], True, "bigint")
    observed = timestamp_or_null(dt.value)
    items, name = b["weather"], _string(b["name"])

    def item_id(e):
        return _number(e["id"], True, "bigint")

    items_missing = F.exists(items, lambda e: e.isNull() | e["id"].isNull() | _string(e["main"]).isNull()
                             | _string(e["description"]).isNull() | _string(e["icon"]).isNull())
    items_bad = F.exists(items, lambda e: e["id"].isNotNull() & item_id(e).isNull())
    wind_present = b["wind"].isNotNull()
    missing = (~(fid.present & name.isNotNull() & items.isNotNull() & b["main"].isNotNull()
                 & temp.present & pressure.present & humidity.present & tmin.present & tmax.present)
               | F.coalesce(items_missing, F.lit(False)))
    bad = (fid.bad | temp.bad | pressure.bad | humidity.bad | tmin.bad | tmax.bad
           | (wind_present & (F.coalesce(speed.bad, F.lit(False)) | F.coalesce(deg.bad, F.lit(False))))
           | (dt.present & observed.isNull()) | F.coalesce(items_bad, F.lit(False)))
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(~F.col("_is_obj"), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_number")))
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    wind = F.when(wind_present, F.struct(speed.value.alias("speed"), deg.value.alias("deg")))
    return df.select(
        *polls.columns, "reject_reason",
        F.when(ok, fid.value).alias("city_id"),
        F.when(ok, name).alias("name"),
        F.when(ok, observed).alias("observed_at"),
        F.when(ok, temp.value).alias("temp"), F.when(ok, pressure.value).alias("pressure"),
        F.when(ok, humidity.value).alias("humidity"),
        F.when(ok & wind_present, speed.value).alias("wind_speed"),
        F.when(ok & wind_present, deg.value).alias("wind_deg"),
        F.when(ok, F.transform(items, lambda e: F.struct(
            item_id(e).alias("id"), _string(e["main"]).alias("main"), _string(e["description"]).alias("description"),
            _string(e["icon"]).alias("icon")))).alias("weather"),
        F.when(ok, F.struct(temp.value.alias("temp"), pressure.value.alias("pressure"),
                            humidity.value.alias("humidity"), tmin.value.alias("temp_min"),
                            tmax.value.alias("temp_max"))).alias("main"),
        F.when(ok, wind).alias("wind"))
