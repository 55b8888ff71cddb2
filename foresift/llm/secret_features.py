"""Candidate patterns for secret scanning, and the features that separate credentials from false positives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

# Documented prefixes of common access key, token and private key formats.
KEY_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "xoxb-",
        "xoxp-",
    ),
    *("sk-", "sk_live_", "rk_live_", "npm_", "pypi-", "hf_", "eyJ", "-----BEGIN"),
)

# Words that are common in placeholders, identifiers and paths but rare in random keys.
DICTIONARY = """
    access account admin api application assets auth build cache change client config connection content data
    database default demo docs download dummy element enter environ error event example factory fake field file
    format from handler here images index input insert internal item key lib list local login main manager message
    model module name none null number object output page pass password path placeholder private process product
    project provider public read redacted release replace request required resource response result sample secret
    server service session settings source src static store stream string system table template test text this
    time todo token type update user util value version word write your
""".split()

# Keywords that indicate a credential, a benign identifier or a placeholder.
_SECRET_NAME_PATTERN = (
    "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
)
_IDENTIFIER_NAME_PATTERN = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|id|order|invoice|base64"
_PLACEHOLDER_PATTERN = "example|sample|dummy|fake|mock|placeholder"

# Path fragments that suggest fake keys (fixtures) or real ones (configuration).
_FIXTURE_PATH_PATTERN = r"test|spec|fixture|example|sample|mock|\block"
_CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy"

_ASSIGNMENT_PATTERN = r"""["']?[ \t]{0,3}[=:][ \t]{0,3}["']?"""
_KEY_PREFIX_PATTERN = "|".join(KEY_PREFIXES)
_CANDIDATE_SUBPATTERNS = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,24}PRIVATE KEY-----)?",
    # A value assigned to a credential-like name.
    rf"""(?<=[=:"']|[=:][ \t]{{1,3}})(?<=(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN})[^\s"'`,;<>=][^\s"'`,;<>]{{7,}}""",
    # A password embedded in a URL.
    r"(?<=:)[^\s:/@]{8,}+(?=@)",
    # A long token that is not an ordinary word: it has a known prefix, a digit or an internal uppercase letter.
    rf"(?<!/)(?=[\w+/-]{{16}})(?={_KEY_PREFIX_PATTERN}|[A-Za-z_+/-]*+[0-9]|[\w+/-]*?[a-z][A-Z])"
    r"[\w+/-]++(?:\.[\w-]{8,}+){0,2}+(?:={1,2}(?![\w\"']))?(?![ \t]{0,3}=)",
)
CANDIDATE_PATTERN = rf"(?<![\w+-])(?=\S{{8}})(?:{'|'.join(_CANDIDATE_SUBPATTERNS)})"


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build features from a candidate ``value``, its context and its document ``path``. Inputs must be non-null."""
    length = F.length(value)

    def match_rate(pattern: str, text: Column = value) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(F.lower(value), pattern, "")) / length

    features = {
        "length": length,
        "known_prefix": value.rlike(f"^(?:{_KEY_PREFIX_PATTERN})"),
        "is_hexadecimal": value.rlike(r"\A[0-9A-Fa-f]+\z"),
        "digit_share": match_rate("[0-9]"),
        "capital_share": match_rate("[A-Z]"),
        "separator_share": match_rate("[-_./]"),
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "case_transitions": match_rate("[a-z][A-Z]"),
        "repeat_transitions": match_rate(r"(.)(?=\1)"),
        "vowel_transitions": match_rate("[aeiou](?=[b-df-hj-np-tv-z])", F.lower(value)),
        "dictionary_coverage": match_coverage(
            "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "fixture_path": path.rlike(f"(?i){_FIXTURE_PATH_PATTERN}"),
        "config_path": path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
        "assigned": before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        "after_secret_name": before.rlike(
            rf"(?i)(?:(?:{_SECRET_NAME_PATTERN})(?: is)?\W{{1,8}}|://[^\s:/]*:)\z"
        ),
        "after_identifier_name": before.rlike(
            rf"(?i)(?<![a-z])(?:{_IDENTIFIER_NAME_PATTERN})\W{{1,8}}\z"
        ),
        "near_illustration_word": F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?:{_PLACEHOLDER_PATTERN})(?!\.[a-z])"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
