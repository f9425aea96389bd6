"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed findings are available.

Examples are generated from templates of published credential formats and common false positives.
Every value is derived from a hash, so none is a real credential.
"""

import json
import re
from collections.abc import Sequence
from itertools import batched
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, get, lit, posexplode, split

from skyvigil.functions.evaluation import evaluate_once
from skyvigil.llm.secret_scan import COMMON_WORDS, MASK

# In the templates below, {hex:16-64} expands to 16 to 64 characters from the named alphabet. {word},
# {Word} and {WORD} expand to a dictionary word in the matching case.
_ALPHABETS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "digit": digits,
    "base32": ascii_uppercase + "234567",
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "typed": ascii_letters + digits + "!#%&*@",
    "x": "x",
}
_PROVIDER_KEYS = [
    "AKIA{base32:16-16}",
    "ASIA{base32:16-16}",
    "AIza{base62:35-35}",
    "ghp_{base62:36-36}",
    "sk_live_{base62:24-32}",
    "xoxb-{digit:11-12}-{base62:24-24}",
    "eyJ{base62:30-120}",
]
_DIGESTS = ["{hex:16-24}", "{hex:32-64}", "{HEX:16-64}", "{base64:24-86}="]
_PASSWORDS = ["{base62:10-40}", "{typed:8-20}", "{hex:8-20}", "{Word}{digit:2-4}!"]
_PLACEHOLDERS = [
    "YOUR_{WORD}_HERE",
    "<{word}_{word}>",
    "${{WORD}_{WORD}}",
    "{x:8-32}",
    "{word}.{word}()",
    "{word}{word}",
    MASK,
]
_BENIGN_NAMES = [
    "{word}{Word}{Word}{Word}",
    "{WORD}{WORD}{WORD}",
    "{WORD}{WORD}{WORD}{WORD}",
    "{WORD}_{WORD}_{WORD}",
    "{word}-{word}-{word}-{digit:1-4}",
    "{word}/{word}/{word}_{word}",
    "{digit:16-20}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
]

# Templates for the text around a value. The first "@" marks the value's position.
_CREDENTIAL_CONTEXTS = [
    "{word} password=@ {word}",
    '{word} token = "@" {word}',
    '"api_key": "@",',
    "export {WORD}_SECRET=@\n",
    "Authorization: Bearer @\n",
    "{word} the access token is @.",
]
_URL_CONTEXTS = [
    "{word} https://{word}:@@{word}.example/",
    "{WORD}_URL={word}://{word}:@@{word}:5432\n",
]
_IDENTIFIER_CONTEXTS = [
    "commit @\n",
    "sha256: @ {word}",
    '"checksum": "@",',
    "{word}_id = @\n",
    "ETag: @\n",
    "md5 @ {word}",
]
_NAME_CONTEXTS = ["{word} = @({word})", "@ = {word}", "{word}: @\n"]
_PROSE_CONTEXTS = [
    "{word} {word} @ {word}",
    "{word}. @, {word}",
    "{WORD} @ {WORD}",
    "\n@\n",
]

_PATHS = [
    "",
    "web",
    "src/app.py",
    "config/prod.yaml",
    ".env",
    "docs/guide.md",
    "tests/test_login.py",
    "yarn.lock",
]

# Each entry is (is_secret, value templates, context templates).
_EXAMPLE_SPECS = [
    (
        True,
        _PROVIDER_KEYS,
        _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS * 3 + _IDENTIFIER_CONTEXTS[3:4],
    ),
    (True, _DIGESTS + _PASSWORDS, (_CREDENTIAL_CONTEXTS + _URL_CONTEXTS) * 2),
    (False, _DIGESTS, _IDENTIFIER_CONTEXTS + _PROSE_CONTEXTS),
    (False, _PLACEHOLDERS, (_CREDENTIAL_CONTEXTS + _URL_CONTEXTS) * 2),
    (
        False,
        _BENIGN_NAMES,
        _NAME_CONTEXTS + _PROSE_CONTEXTS * 3 + _IDENTIFIER_CONTEXTS[3:4],
    ),
]

_SLOT_PATTERN = r"\{(word|Word|WORD)\}|\{(\w+):(\d+)-(\d+)\}"


def generate_seed_findings(
    spark: SparkSession, dictionary: Sequence[str] = (), per_pattern: int = 12
) -> DataFrame:
    """Generate `per_pattern` rows of `before`, `value`, `after`, `path` and `is_secret` per template and context.

    Benign names are built from `dictionary`, which should be the one the scanner will use.
    """
    patterns = [
        {
            "is_secret": is_secret,
            "parts": [_parse_slots(part) for part in (before, template, after)],
        }
        for is_secret, templates, contexts in _EXAMPLE_SPECS
        for template in templates
        for before, after in (context.split("@", 1) for context in contexts)
    ]
    slot_schema = "struct<kind: string, text: string, low: int, high: int>"
    schema = f"array<struct<is_secret: boolean, parts: array<array<{slot_schema}>>>>"
    seed_sql = "xxhash64(pattern_no, id, part_no, slot_no)"
    word_sql = f"words[pmod({seed_sql}, size(words))]"
    random_chars_sql = f"""array_join(transform(sequence(1, slot.low + pmod({seed_sql}, slot.high - slot.low + 1)),
        at -> substring(slot.text, pmod(xxhash64({seed_sql}, at), length(slot.text)) + 1, 1)), '')"""
    parts_sql = f"""transform(pattern.parts, (part, part_no) -> array_join(transform(part, (slot, slot_no) ->
        CASE slot.kind WHEN 'fixed' THEN slot.text WHEN 'drawn' THEN {random_chars_sql}
            WHEN 'WORD' THEN upper({word_sql}) WHEN 'Word' THEN initcap({word_sql}) ELSE {word_sql} END), ''))"""
    return (
        spark.range(0, per_pattern, 1, 1)
        .withColumn("words", split(lit(" ".join([*COMMON_WORDS, *dictionary])), " "))
        .select(
            "*",
            posexplode(from_json(lit(json.dumps(patterns)), schema)).alias(
                "pattern_no", "pattern"
            ),
        )
        .select(
            evaluate_once(expr(parts_sql)).alias("parts"),
            get(
                lit(_PATHS), expr(f"int(pmod(xxhash64(pattern_no, id), {len(_PATHS)}))")
            ).alias("path"),
            "pattern.is_secret",
        )
        .selectExpr(
            "parts[0] AS before",
            "parts[1] AS value",
            "parts[2] AS after",
            "path",
            "is_secret",
        )
    )


def _parse_slots(template: str) -> list[dict]:
    """Parse a template into an ordered list of literal, dictionary-word and random-character slots."""
    prefix, *rest = re.split(_SLOT_PATTERN, template)
    slots = [{"kind": "fixed", "text": prefix}]
    for word_case, alphabet, min_len, max_len, suffix in batched(rest, 5):
        random_slot = alphabet and {
            "kind": "drawn",
            "text": _ALPHABETS[alphabet],
            "low": int(min_len),
            "high": int(max_len),
        }
        slots += [random_slot or {"kind": word_case}, {"kind": "fixed", "text": suffix}]
    return slots
