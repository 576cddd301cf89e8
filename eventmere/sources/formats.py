"""Reader and writer options for lossless round trips in each file format."""

import uuid

_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STANDARD_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}

# Spark's default Parquet timestamps have no statistics, which prevents data skipping on time.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

WRITE_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "json": {**_ISO_UTC_OPTIONS, "ignoreNullFields": "true"},
    "csv": {
        **_ISO_UTC_OPTIONS,
        **_STANDARD_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

READ_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
    "csv": {
        **_STANDARD_CSV_OPTIONS,
        "timeZone": "UTC",
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # This defaults to the NUL character, which makes the parser drop NULs next to quotes.
        "charToEscapeQuoteEscaping": '"',
        # An unquoted empty field is always null. A unique sentinel keeps "" as an empty string.
        "nullValue": uuid.uuid4().hex,
    },
}
