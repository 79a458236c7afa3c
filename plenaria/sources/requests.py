"""Complete HTTP requests from a table of request options.

An option row has ``url`` and optionally

* ``method``: by default POST for a request with a body, else GET;
* ``headers``: map of header names to values;
* ``params``: query parameters, an array of (name, value);
* ``form``: form data, an array of (name, value);
* ``json``: a JSON text.

Parameters and form data are percent-encoded in built-in expressions, so whole
request tables are prepared without Python.  Nothing is sent here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = "array<struct<name:string,value:string>>"
OPTIONS = {"method": "string", "headers": "map<string,string>", "params": FIELDS, "form": FIELDS, "json": "string"}
ACCEPT_JSON = {"Accept": "application/json"}


def percent_encoded(text: Column) -> Column:
    """UTF-8 bytes as ``%XX``, except ASCII letters, digits and ``_.-~``; a
    space becomes ``+``."""
    # The built-in function keeps "*" and encodes "~".
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def encoded_fields(fields: Column) -> Column:
    """``name=value`` joined by ``&``, without the fields whose value is null."""
    present = F.filter(fields, lambda f: f["value"].isNotNull())
    return F.array_join(F.transform(present, lambda f: F.concat(percent_encoded(f["name"]), F.lit("="), percent_encoded(f["value"]))), "&")


def named_fields(**fields: Column) -> Column:
    """Columns as fields, in the order given."""
    return F.array(*[F.struct(F.lit(n).alias("name"), c.cast("string").alias("value")) for n, c in fields.items()])


def with_defaults(own: Column, defaults: Column) -> Column:
    """Headers with those of ``defaults`` that ``own`` does not have in any case."""
    own = F.coalesce(own, F.create_map().cast("map<string,string>"))
    names = F.transform(F.map_keys(own), lambda k: F.lower(k))
    return F.map_concat(own, F.map_filter(defaults, lambda k, v: v.isNotNull() & ~F.array_contains(names, F.lower(k))))


def build_requests(options: DataFrame, default_headers: dict[str, str] = ACCEPT_JSON) -> DataFrame:
    """``options`` with complete ``url``, ``method`` and ``headers``, and with
    ``form_body`` and ``json_body`` (null for requests of another kind) in place of
    ``params``, ``form`` and ``json``."""
    given = options.withColumns({n: F.lit(None).cast(t) for n, t in OPTIONS.items() if n not in options.columns})
    query = encoded_fields(F.col("params"))
    mark = F.when(F.contains(F.col("url"), F.lit("?")), "&").otherwise("?")
    has_body = F.col("form").isNotNull() | F.col("json").isNotNull()
    method = F.coalesce(F.upper("method"), F.when(has_body, "POST").otherwise("GET"))
    content = F.when(F.col("json").isNotNull(), "application/json").when(F.col("form").isNotNull(), "application/x-www-form-urlencoded")
    defaults = F.create_map(*[F.lit(x) for pair in default_headers.items() for x in pair], F.lit("Content-Type"), content)
    return given.withColumns({
        "method": method,
        "url": F.when(F.coalesce(query, F.lit("")) == "", F.col("url")).otherwise(F.concat("url", mark, query)),
        "headers": with_defaults(F.col("headers"), defaults),
        "form_body": encoded_fields(F.col("form")),
        "json_body": F.col("json"),
    }).drop("params", "form", "json")
