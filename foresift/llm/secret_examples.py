"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed corpus findings are available.

Every value is generated from a hash, in the format of either a real credential or a common false positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import constant
from foresift.llm.secret_features import DICTIONARY, KEY_PREFIXES

# Leading context for credentials, benign identifiers and prose, then the trailing context shared by all of them.
_SECRET_PREFIXES = (
    *(
        "password=",
        "DB_PASSWORD=",
        'passwd: "',
        'token = "',
        "access_token=",
        '"api_key": "',
        "API_KEY='",
    ),
    *(
        "client_secret: ",
        'SECRET_KEY = "',
        "Authorization: Bearer ",
        "the password is ",
        "postgres://admin:",
    ),
)
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"id": "',
    "request_id=",
    'ETag: "',
    "order ",
    ";base64,",
)
_PROSE_PREFIXES = (
    "",
    "as shown in ",
    "and then ",
    "see the notes.\n",
    "which gave (",
    "for this, ",
)
_OTHER_PREFIXES = ("name = ", 'href="', "import ", "class ", "file: ")
_PLACEHOLDER_PREFIXES = (
    'dummy_token = "',
    "fake_password=",
    'mock_api_key: "',
    "an example token: ",
)
_SUFFIXES = ("", '"', '",\n', "\n", " and so on", ".", "@db.internal/app")

_PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN %1$sPRIVATE KEY-----\n%2$s-----END %1$sPRIVATE KEY-----"
)

_PLAIN_PATHS = (
    "",
    "web",
    "forum/thread",
    "src/client.py",
    "notes/setup.md",
    "app/.env",
    "config/production.yml",
)
_FIXTURE_PATHS = (
    "tests/test_login.py",
    "spec/fixtures/users.json",
    "examples/quickstart.md",
    "package-lock.json",
)


class _RandomExpressions:
    """Builds deterministic pseudorandom expressions by hashing the row ``id`` with a new salt each time."""

    def __init__(self):
        self._salts = count()

    def number(self, min_value: int, max_value: int) -> Column:
        return F.expr(
            f"int(pmod(xxhash64(id, {next(self._salts)}), {max_value - min_value + 1}) + {min_value})"
        )

    def pick(self, options: Sequence[str]) -> Column:
        return F.get(
            constant(list(options), "array<string>"), self.number(0, len(options) - 1)
        )

    def _digest(self) -> Column:
        return F.expr(f"sha2(concat(id, '/{next(self._salts)}'), 512)")

    def hexadecimal(self, min_length: int, max_length: int) -> Column:
        digits = F.left(self._digest(), self.number(min_length, max_length))
        return F.when(self.number(1, 5) == 1, F.upper(digits)).otherwise(digits)

    def text(self, alphabet: str, min_length: int, max_length: int) -> Column:
        """Generate a string of Base64 characters restricted to the regex character class ``alphabet``."""
        chars = F.regexp_replace(
            F.base64(F.unhex(self._digest())), f"[^{alphabet}]", ""
        )
        return F.left(chars, self.number(min_length, max_length))

    def digits(self, min_length: int, max_length: int) -> Column:
        return F.left(
            F.regexp_replace(self._digest(), "[a-f]", ""),
            self.number(min_length, max_length),
        )

    def words(self) -> Column:
        return F.slice(
            F.array(*(self.pick(DICTIONARY) for _ in range(5))), 1, self.number(2, 5)
        )


def _build_finding_templates(
    rng: _RandomExpressions,
) -> list[tuple[bool, Column, Sequence[str], Sequence[str]]]:
    """Return an ``(is_secret, value, prefixes, paths)`` template for each kind of finding."""
    all_paths = _PLAIN_PATHS + _FIXTURE_PATHS
    mixed_prefixes = _SECRET_PREFIXES + 2 * _PROSE_PREFIXES
    benign_prefixes = _IDENTIFIER_PREFIXES + _PROSE_PREFIXES + _OTHER_PREFIXES
    key_id = F.concat(
        rng.pick(["AKIA", "ASIA"]), F.upper(rng.text("A-Za-z2-7", 16, 16))
    )
    prefixed_token = F.concat(
        rng.pick(KEY_PREFIXES[2:-1]), rng.text("A-Za-z0-9", 20, 64)
    )
    key_lines = F.repeat(
        F.concat(rng.text("A-Za-z0-9+/", 64, 64), F.lit("\n")), rng.number(0, 4)
    )
    key_type = rng.pick(["", "RSA ", "EC ", "OPENSSH "])
    private_key = F.format_string(_PRIVATE_KEY_TEMPLATE, key_type, key_lines)
    password = F.translate(rng.text("A-Za-z0-9+/", 8, 24), "+/QZ", "!#$%")
    uuid = F.regexp_replace(
        rng.hexadecimal(32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    joined_words = F.replace(
        F.array_join(rng.words(), " "), F.lit(" "), rng.pick(["_", "-", ".", "/", ""])
    )
    camel_case = F.concat(
        F.replace(F.initcap(F.array_join(rng.words(), " ")), F.lit(" ")),
        rng.digits(0, 3),
    )
    env_variable = F.format_string("${%s}", F.upper(F.array_join(rng.words(), "_")))
    masked_key = F.concat(
        rng.pick(["", "", "sk-", "ghp_", "AKIA"]),
        F.repeat(rng.pick(list("xX*0")), rng.number(8, 36)),
    )
    dated_name = F.concat_ws(
        "-", rng.pick(DICTIONARY), rng.digits(4, 4), rng.digits(2, 2), rng.digits(2, 8)
    )
    return [
        (True, key_id, mixed_prefixes, all_paths),
        (True, prefixed_token, mixed_prefixes, all_paths),
        (True, private_key, mixed_prefixes, all_paths),
        (True, rng.hexadecimal(12, 32), _SECRET_PREFIXES, _PLAIN_PATHS),
        (True, rng.hexadecimal(32, 64), _SECRET_PREFIXES, all_paths),
        (True, password, _SECRET_PREFIXES, _PLAIN_PATHS),
        (True, rng.text("a-z0-9", 12, 32), _SECRET_PREFIXES, _PLAIN_PATHS),
        (True, rng.text("A-Za-z0-9+/", 24, 64), _SECRET_PREFIXES, all_paths),
        (False, password, _SECRET_PREFIXES, _FIXTURE_PATHS),
        (False, rng.text("A-Za-z0-9", 12, 40), _PLACEHOLDER_PREFIXES, _FIXTURE_PATHS),
        (False, rng.hexadecimal(16, 64), benign_prefixes, all_paths),
        (False, rng.text("A-Za-z0-9+/", 16, 80), benign_prefixes, all_paths),
        (False, F.upper(rng.text("A-Za-z0-9", 16, 28)), benign_prefixes, all_paths),
        (False, uuid, benign_prefixes, all_paths),
        (False, rng.digits(16, 22), benign_prefixes, all_paths),
        (False, dated_name, benign_prefixes, all_paths),
        (False, joined_words, _SECRET_PREFIXES + benign_prefixes, all_paths),
        (False, camel_case, _SECRET_PREFIXES + benign_prefixes, all_paths),
        (False, env_variable, _SECRET_PREFIXES, all_paths),
        (False, masked_key, mixed_prefixes, all_paths),
    ]


def generate_synthetic_findings(spark: SparkSession, per_kind: int = 150) -> DataFrame:
    """Generate ``per_kind`` rows per template, with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    rng = _RandomExpressions()
    findings = [
        F.struct(
            value.alias("value"),
            rng.pick(prefixes).alias("before"),
            rng.pick(_SUFFIXES).alias("after"),
            rng.pick(paths).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, prefixes, paths in _build_finding_templates(rng)
    ]
    return spark.range(per_kind, numPartitions=1).select(F.inline(F.array(*findings)))
