"""Parse network names from registry responses, such as ``{"data":[{"64513":"X"}],"meta":{}}``."""

from pyspark.sql import DataFrame

from edgelog.functions.json_values import as_array, is_present, with_json
from edgelog.functions.steps import with_derived_columns


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into its ``asn`` and either a ``name`` or a failure ``reason``.

    The reasons are ``http_error``, ``bad_body`` (the body does not match the structure above or
    has non-string values) and ``no_match`` (a valid response that omits the requested ASN).
    """
    parsed = with_derived_columns(
        with_json(responses, "body"),
        _data=as_array("data", "map<string, variant>"),
        _sound=f"""
            {is_present('meta')} AND forall(
                _data, item -> forall(map_values(item), v -> schema_of_variant(v) = 'STRING'))""",
        _name="get(array_compact(transform(_data, item -> string(item[string(asn)]))), 0)",
        reason="""
            CASE WHEN (http_status DIV 100 = 2) IS NOT TRUE THEN 'http_error'
                 WHEN _sound IS NOT TRUE THEN 'bad_body'
                 WHEN _name IS NULL THEN 'no_match' END""",
        name="IF(reason IS NULL, _name, NULL)",
    )
    return parsed.select("asn", "name", "reason")


def extract_registry_names(responses: DataFrame) -> DataFrame:
    """Return ``asn`` and ``name`` for each response with a name. An empty string counts as one."""
    return parse_responses(responses).filter("name IS NOT NULL").select("asn", "name")
