"""HMAC-SHA256 (RFC 2104) using Spark's built-in hash, keeping the key out of plans and logs."""

import base64
import binascii
import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECRET_ENV_VAR = "MAILTRAIL_SIGNING_SECRET"
OLD_SECRET_ENV_VAR = "MAILTRAIL_OLD_SIGNING_SECRET"

_BLOCK_BYTES = 64
_PAD_MASKS = {"inner": 0x36, "outer": 0x5C}
_SECRET_PREFIX = "whsec_"


@dataclass(frozen=True)
class SigningKey:
    """The provider's webhook signing key. The key material is excluded from `repr`."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if not self.material:
            raise ValueError("the signing key is missing")

    @classmethod
    def from_secret(cls, secret: str | None) -> "SigningKey":
        """Parse a configured secret: either `whsec_` followed by base64, or plain UTF-8 text."""
        if not secret or not secret.startswith(_SECRET_PREFIX):
            return cls((secret or "").encode())
        try:
            return cls(
                base64.b64decode(secret.removeprefix(_SECRET_PREFIX), validate=True)
            )
        except binascii.Error:
            raise ValueError("the signing secret is not valid base64") from None

    def sign(self, spark: SparkSession, message: Column) -> Column:
        """Compute the base64-encoded signature of the message's UTF-8 bytes.

        A literal key would leak into `explain` output and the Spark event log. The padded keys are
        instead read from a scalar subquery over one local row, whose values never appear in a plan.
        """
        padded_keys = (
            spark.createDataFrame(self._pads()).select(F.struct(*_PAD_MASKS)).scalar()
        )
        inner_hash = _sha256(F.concat(padded_keys["inner"], message.cast("binary")))
        return F.base64(_sha256(F.concat(padded_keys["outer"], inner_hash)))

    def _pads(self) -> pa.Table:
        key = self.material
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        key = key.ljust(_BLOCK_BYTES, b"\0")
        return pa.table(
            {name: [bytes(b ^ mask for b in key)] for name, mask in _PAD_MASKS.items()}
        )


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))
