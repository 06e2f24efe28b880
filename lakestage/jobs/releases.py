"""Publish de-identified doses for analysts, removing the names, addresses and ids staging keeps."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.text import label
from lakestage.functions.values import parse_date
from lakestage.operators.skew import LookupTable
from lakestage.sources.datasets import Dataset

MIN_CLIENTS_PER_GROUP = 5

_QUASI_IDENTIFIERS = ("birth_decade", "gender", "county")
_HMAC_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def release_doses(
    doses: DataFrame,
    release: Dataset,
    secret_key: bytes,
    min_clients: int = MIN_CLIENTS_PER_GROUP,
) -> int:
    """Overwrite ``release`` with the doses, pseudonymizing ids by HMAC and generalizing dates.

    Doses without a client are dropped. If fewer than ``min_clients`` share a birth decade, gender
    and county, those quasi-identifiers are set to null and the row is flagged as ``suppressed``.
    """
    pseudonymize = hmac_sha256(doses.sparkSession, secret_key)
    birth_year = F.year(parse_date(F.col("client_birth_date")))
    generalized = doses.filter(F.col("client_id").isNotNull()).select(
        *registry.ID_COLUMNS,
        (birth_year - birth_year % 10).alias("birth_decade"),
        label(F.col("client_gender")).alias("gender"),
        label(F.col("county")).alias("county"),
        label(F.col("vaccine_name")).alias("vaccine"),
        F.year(registry.dose_date()).alias("dose_year"),
    )
    keyed_doses = generalized.withColumn(
        "group", F.to_json(F.struct(*_QUASI_IDENTIFIERS))
    )
    group_sizes = keyed_doses.groupBy("group").agg(
        F.count_distinct("client_id").alias("clients")
    )
    small_groups = LookupTable(
        group_sizes.filter(F.col("clients") < min_clients), ["group"]
    )
    is_suppressed = F.col("clients").isNotNull()
    return release.replace(
        small_groups.join(keyed_doses).select(
            pseudonymize(F.format_string("dose:%s", "immunization_id")).alias(
                "dose_token"
            ),
            pseudonymize(F.format_string("client:%s", "client_id")).alias(
                "client_token"
            ),
            *[
                F.when(~is_suppressed, F.col(name)).alias(name)
                for name in _QUASI_IDENTIFIERS
            ],
            "vaccine",
            "dose_year",
            is_suppressed.alias("suppressed"),
        )
    )


def hmac_sha256(spark: SparkSession, key: bytes) -> Callable[[Column], Column]:
    """Return a function that computes the hex-encoded HMAC of a string column (RFC 2104).

    The key is passed as data because a literal would leak into plans, logs and error messages.
    """
    key_block = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    padded_keys = [
        bytes(byte ^ pad for byte in key_block.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    inner_key, outer_key = (
        spark.createDataFrame(pa.table({"pad": [pad]})).scalar() for pad in padded_keys
    )

    def sign(message: Column) -> Column:
        inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        return F.sha2(F.concat(outer_key, inner_hash), 256)

    return sign
