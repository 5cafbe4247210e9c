"""Support for character encodings other than UTF-8."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.settings import CsvFormat


def charset(spark: SparkSession, csv_format: CsvFormat) -> str:
    """Return the JVM charset name. For non-UTF-8, enable the session config Spark needs to accept all JVM charsets."""
    if csv_format.codec == "utf-8":
        return "UTF-8"
    charset_class = getattr(spark._jvm, "java.nio.charset.Charset")
    prefix, _, suffix = csv_format.codec.rpartition("-")
    for name in (csv_format.codec, csv_format.codec.replace("_", "-"), prefix + suffix):
        if charset_class.isSupported(name):
            spark.conf.set("spark.sql.legacy.javaCharsets", "true")
            return charset_class.forName(name).name()
    raise ValueError(f"this JVM does not have the encoding {csv_format.encoding!r}")


def decode_content(
    spark: SparkSession, content: Column, csv_format: CsvFormat
) -> Column:
    """Decode bytes to a string. A leading BOM determines the byte order if the encoding does not specify one."""
    if csv_format.codec == "utf-8":
        return content.cast("string")
    charset_name = charset(spark, csv_format)
    return F.decode(
        content,
        charset_name.removesuffix("LE") if csv_format.byte_order_mark else charset_name,
    )


def row_is_encodable(df: DataFrame, csv_format: CsvFormat) -> Column:
    """Return whether every character in a row can be encoded. Spark would write unsupported characters as ``?``."""
    if csv_format.is_unicode:
        return F.lit(True)
    codec = csv_format.codec

    @F.arrow_udf("boolean")
    def is_encodable(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text.encode(codec, "ignore").decode(codec) == text
                for text in texts.to_pylist()
            ],
            pa.bool_(),
        )

    return is_encodable(
        F.concat_ws(" ", *(name for name, dtype in df.dtypes if dtype == "string"))
    )
