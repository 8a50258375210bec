"""HTML character entity decoding."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[^&]+|&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[0-9a-zA-Z]*;?"
# Spark map lookups are linear scans, so entities for the most common characters come first.
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
)
# Some legacy entities are also recognised without a trailing semicolon.
_BARE_ENTITY_PATTERN = (
    r"\A&(?:" + "|".join(name for name in html5 if not name.endswith(";")) + ")"
)
# Browsers decode numeric entities 128-159 as Windows-1252 bytes, not as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

# This expression is rebuilt for every page field. A SQL string takes one Py4J call, whereas the
# Column API would take hundreds.
_DECODE_SQL = """
given -> array_join(transform(given.tokens, token -> CASE
    WHEN NOT startswith(token, '&') THEN token
    WHEN startswith(token, '&#') THEN transform(
        array(try_cast(coalesce(
            regexp_substr(token, '(?<=#)[0-9]+'),
            conv(regexp_extract(token, '[xX]0*([^;]{1,6});?$'), 16, 10)
        ) AS INT)),
        code -> CASE
            WHEN code BETWEEN 128 AND 159 THEN substr(given.windows_1252, code - 127, 1)
            WHEN code BETWEEN 1 AND 1114111 AND code NOT BETWEEN 55296 AND 57343 -- no surrogates
            THEN decode(unhex(format_string('0000feff%08x', code)), 'UTF-32')
            ELSE '\N{REPLACEMENT CHARACTER}'
        END
    )[0]
    ELSE coalesce(
        if(endswith(token, ';'), try_element_at(given.named, token), NULL),
        transform(
            array(regexp_extract(token, given.bare_name, 0)),
            name -> replace(token, name, try_element_at(given.named, name))
        )[0],
        token
    )
END), '')
"""


def decode_entities(text: Column, *, bare_names: bool = True) -> Column:
    """Decode named and numeric entities in a single pass, leaving unknown names unchanged.

    Use ``bare_names=False`` for attribute values; otherwise the ``&copy`` in ``?a=1&copy=2`` is
    decoded as a copyright sign.
    """
    decoder_args = F.struct(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
        F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>").alias("named"),
        F.lit(_BARE_ENTITY_PATTERN if bare_names else "").alias("bare_name"),
        F.lit(_WINDOWS_1252).alias("windows_1252"),
    )
    return F.get(
        F.call_function("transform", F.array(decoder_args), F.expr(_DECODE_SQL)), 0
    )
