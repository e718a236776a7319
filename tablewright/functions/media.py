"""File format detection from magic bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring, when

# File signatures, as regex patterns over the first twelve bytes in hex.
MAGIC_BYTES = {
    "image/png": "89504E470D0A1A0A",
    "image/jpeg": "FFD8",
    "image/gif": "47494638",
    "image/webp": "52494646.{8}57454250",
    "application/pdf": "25504446",
}


def media_type(content: Column) -> Column:
    """Detect the media type of binary content, regardless of file name. Return null for unknown formats."""
    header_hex = F.hex(substring(content, 1, 12))
    return coalesce(
        *[
            when(header_hex.rlike(f"^{signature}"), name)
            for name, signature in MAGIC_BYTES.items()
        ]
    )
