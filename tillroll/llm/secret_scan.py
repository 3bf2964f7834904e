"""Secrets in texts: credentials by their form, and random strings by their tokens.

A vocabulary learned from ordinary text covers names and words with few tokens,
but needs a token for every two or so characters of a random string. So the
number of characters per token tells keys and passwords from long words, without
knowing their format. Digests and identifiers look random, too, and are left out
by their form.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forms of credentials: the pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (
        re.compile(
            r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        1,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A shorter run would be dropped, and a part of a run is never longer than the run.
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Strings that may be random: long enough to judge by their tokens, with letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")

# Characters per token below which a string counts as random.
RANDOM_BELOW = 2.0

# Digests (MD5 and SHA in hexadecimal), UUIDs, and words and numbers with separators between them.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:(?:[A-Za-z]++|[0-9]++)(?:[+/_-]++|$))++)"
)

# How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = [*FORMS, "random"]

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def default_ranks() -> str:
    """Path of the byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the content of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def credential_spans(text: str) -> list[Span]:
    """Everything in ``text`` that has the form of a credential."""
    return [
        (match.start(), kind, match.end())
        for kind, (pattern, group, least) in enumerate(FORMS.values())
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]


def random_spans(text: str, encoding: tiktoken.Encoding) -> list[Span]:
    """Strings in ``text`` that take too many tokens for their length to be words."""
    found = [match for match in CANDIDATE.finditer(text) if not KNOWN.fullmatch(match.group())]
    return [
        (match.start(), KINDS.index("random"), match.end())
        for match in found
        if match.end() - match.start() < RANDOM_BELOW * len(encoding.encode_ordinary(match.group()))
    ]


def with_secrets(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` in place of the text column.

    ``secrets`` is an array of ``start, kind, end`` in characters, the end not
    included, sorted by start and then kind. Kinds are ``assign`` (a value given
    to a name such as password), ``access`` (access key ids), ``hex`` (long
    hexadecimal strings) and ``random``; a random string that overlaps one of the
    others is not repeated. A null or empty text has none. Repeated rows return
    each time; an existing column ``secrets`` is replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def spans(value: str | None, encoding: tiktoken.Encoding) -> list[dict]:
        known = credential_spans(value or "")
        fresh = [
            (start, kind, end)
            for start, kind, end in random_spans(value or "", encoding)
            if not any(start < other_end and other < end for other, _, other_end in known)
        ]
        return [{"start": start, "kind": KINDS[kind], "end": end} for start, kind, end in sorted(known + fresh)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks.value)
        for batch in batches:
            found = pa.array([spans(value.as_py(), encoding) for value in batch.columns[-1]], spans_type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "secrets"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "secrets")]
    none = F.lit(None).cast("array<struct<start:long,kind:string,end:long>>")
    schema = docs.select(*kept, none.alias("secrets")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def secret_report(spark, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """How many credentials of each form every document holds, and where all secrets lie."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, ranks_path or default_ranks())

    def listed(condition: str) -> str:
        return f"array_join(transform(filter(secrets, s -> {condition}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS long) AS n_{kind}" for kind in KINDS]
    return found.selectExpr(
        "doc_id",
        *counts[:-1],
        f"sha2({listed("s.kind != 'random'")}, 256) AS base_sha256",
        f"{listed('true')} AS spans",
        counts[-1],
    )
