"""Personal data in text, found from anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, address schemes, digit pairs
and identifier cues. A small deterministic parser expands each anchor to the whole email
address, network address, card, phone or bank account number around it and validates
it. A stretch that was already parsed is not parsed again.

Spans are in code points with an exclusive end. The four base kinds are the leftmost
non-overlapping ones of their kind in the text:

* ``email``: a name, an at-sign, and a domain of two labels or more;
* ``ip``: four dotted numbers of at most 255;
* ``card``: 16 to 19 digits with single spaces or hyphens between them and a valid Luhn sum;
* ``phone``: a plus sign and 8 to 15 digits.

Further kinds are marked as not base. ``login`` is the user part of an address such as
``scheme://user:password@host``. The others follow a cue word:

* ``iban``: a bank account number with valid check digits and the length that its country uses;
* ``ssn``: a social security number of a range that is issued;
* ``passport``: six to nine digits after up to two letters;
* ``account``: an account number of 6 to 17 digits;
* ``routing``: a bank's routing number with a valid check digit;
* ``key``: an access key of 16 characters or more, letters and digits mixed.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.tables import id_and_text, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
DIGITS = "0123456789"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"

NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@]+(?=@[A-Za-z0-9\[])")
IBAN = re.compile(r"[\s:#.]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
# What may stand between a cue and its number, as in "passport no. is: ".
LINK = r"(?i:[ _-]?(?:numbers?|num|no|nr)\b)?[.#]?(?: is| was)?[\s:=#\"']{1,4}"
# Kinds that follow a cue: their cues, and the shape of what follows.
CUED = {
    "ssn": (("ssn", "social security"), re.compile(LINK + r"([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9A-Za-z])")),
    "passport": (("passport",), re.compile(LINK + r"([A-Z]{0,2}[0-9]{6,9})(?![0-9A-Za-z])")),
    "account": (("account", "acct"), re.compile(LINK + r"([0-9](?:[ -]?[0-9]){5,16})(?![0-9A-Za-z])")),
    "routing": (("routing",), re.compile(LINK + r"([0-9]{9})(?![0-9A-Za-z])")),
    "key": (
        ("api_key", "api-key", "api key", "apikey", "secret_key", "access_key", "access_token", "auth_token"),
        re.compile(r"[\"']?\s?[:=]\s?[\"']?([A-Za-z0-9_\-]{16,})"),
    ),
}
WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Z0-9])")
# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for cue in ("IBAN", "Iban", "iban"):
        found.add_word(cue, ("iban", 4))
    for kind, (cues, _) in CUED.items():
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize(), cue.title()):
                found.add_word(form, (kind, len(form)))
    for a in DIGITS:
        found.add_word("+" + a, ("phone", 2))
        for b in DIGITS:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for gap in ("", " ", "-"):
                found.add_word(a + gap + b, ("card", 2 + len(gap)))
    found.make_automaton()
    return found


def luhn_valid(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(account: str) -> bool:
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def cued_valid(kind: str, value: str) -> bool:
    """Whether what follows a cue can be an identifier of its kind."""
    digits = [int(c) for c in value if c in DIGITS]
    if kind == "ssn":
        area, group, serial = (int("".join(map(str, digits[a:b]))) for a, b in ((0, 3), (3, 5), (5, 9)))
        return area not in (0, 666) and area < 900 and group > 0 and serial > 0
    if kind == "routing":
        return any(digits) and sum(d * w for d, w in zip(digits, (3, 7, 1) * 3)) % 10 == 0
    if kind == "key":
        return 0 < len(digits) and any(c.isalpha() for c in value)
    return len(set(digits)) > 1


def account_end(run: str) -> int:
    """Where the valid account number at the start of ``run`` ends, or 0.

    Words in capitals or digits may follow it. Where the country's length isn't known, the
    longest valid reading counts.
    """
    for end in reversed([m.start() for m in WORD_END.finditer(run)]):
        account = run[:end].replace(" ", "")
        if len(account) == IBAN_LENGTHS.get(account[:2], len(account)) and iban_valid(account):
            return end
    return 0


def _run_start(text: str, at: int, floor: int, digits_and: str) -> int:
    """Start of the digit run around ``at``; ``digits_and`` are single characters allowed between digits."""
    while True:
        if at > floor and text[at - 1] in DIGITS:
            at -= 1
        elif at > floor + 1 and text[at - 1] in digits_and and text[at - 2] in DIGITS:
            at -= 2
        else:
            return at


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, base) of all personal data in ``text``, by kind and then by start."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in (*BASE_KINDS, "login", "iban", *CUED)}
    done = dict.fromkeys(spans, 0)
    for last, (kind, size) in _anchors().iter(text):
        start = last + 1 - size
        if start < done[kind]:
            continue
        if kind == "email":
            first = start
            while first > done[kind] and text[first - 1] in NAME_CHARS:
                first -= 1
            if first < start and (domain := DOMAIN.match(text, start + 1)):
                spans[kind].append((first, domain.end()))
                done[kind] = domain.end()
        elif kind == "ip":
            run = DOTTED.match(text, _run_start(text, start, done[kind], "."))
            parts, at = run.group().split("."), run.start()
            for k in range(0, len(parts) - 3, 4):
                end = at + sum(map(len, parts[k : k + 4])) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in parts[k : k + 4]):
                    spans[kind].append((at, end))
                at = end + 1
            done[kind] = run.end()
        elif kind == "card":
            run = CARD.match(text, _run_start(text, start, done[kind], " -"))
            digits = run.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                spans[kind].append(run.span())
            done[kind] = run.end()
        elif kind == "phone":
            if run := PHONE.match(text, start):
                if 8 <= sum(c in DIGITS for c in run.group()) <= 15:
                    spans[kind].append(run.span())
                done[kind] = run.end()
        elif kind == "login":
            if user := LOGIN.match(text, last + 1):
                spans[kind].append(user.span())
                done[kind] = user.end()
        elif kind in CUED:
            if (value := CUED[kind][1].match(text, last + 1)) and cued_valid(kind, value[1]):
                spans[kind].append(value.span(1))
                done[kind] = value.end(1)
        elif account := IBAN.match(text, last + 1):
            if size := account_end(account.group(1)):
                done[kind] = account.start(1) + size
                spans[kind].append((account.start(1), done[kind]))
    return [(kind, a, b, kind in BASE_KINDS) for kind, found in spans.items() for a, b in found]


def personal_data(text: Column) -> Column:
    """The spans of :func:`find_spans` as an array column; a null text has none."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[dict(zip(("kind", "start", "end", "base"), s)) for s in find_spans(t)] for t in texts], dtype="object"
        )

    return spans(F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts of personal data by kind, and all spans."""
    docs = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    found = docs.select("id", personal_data(F.col("text")).alias("spans"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(_listed(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
