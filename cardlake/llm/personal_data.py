"""Finding and masking personal data in texts."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.frames import computed, table

# In the order used for spans that start together.
KINDS = ["email", "ip", "card", "phone", "address", "account"]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

SCHEMES = ["http", "https", "ftp", "sftp", "ssh", "sip", "mailto", "tel"]
# Words that announce an account or identity number.
ACCOUNT_CUES = ["account", "acct", "iban", "ssn", "social security", "passport", "customer id", "member id",
                "konto", "kontonummer", "ausweis", "compte", "cuenta", "pasaporte", "passeport"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WEB = re.compile(r"[^\s\"'<>()\[\]{}|\\^`]+")
_PERSONAL_WEB = re.compile(r"[^/]*@|[^/]+/(?:~|users?/|profiles?/|people/|in/|u/)[^/?#]+", re.I)
_AFTER_CUE = re.compile(r"(?:[ \t]*(?:number|nummer|numéro|número|no|nr|num|id)\b\.?)?[ \t]*(?:is\b|[:=#])?[ \t]*", re.I)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_GROUP_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
# As many digits as the longest IBAN has, so a mistyped one is found whole.
_NUMBER = re.compile(r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,31}(?![A-Za-z0-9])")
# Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for scheme in SCHEMES:
        end = ":" if scheme in ("mailto", "tel", "sip") else "://"
        for form in {scheme, scheme.upper(), scheme.capitalize()}:
            found.add_word(form + end, ("scheme", len(scheme + end)))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("cue", len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return (len(plain) == IBAN_LENGTHS.get(plain[:2], len(plain))
            and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1)


def _iban_end(text: str, start: int) -> int | None:
    """Where the IBAN at ``start`` ends. Capitals and digits after it look like more of it, so each group's end is tried."""
    match = _IBAN.match(text, start)
    if not match:
        return None
    ends = [m.start() for m in _GROUP_END.finditer(text, start + 15, match.end() + 1) if m.start() <= match.end()]
    return next((end for end in reversed(ends) if _iban(text[start:end])), None)


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end) in code points, by start and then kind.

    One pass of the automaton finds the anchors; a parser for each kind reads
    the boundaries around its anchor and checks the value. Spans of one kind
    never overlap, and a refused value is not tried again from within.
    """
    spans, end = [], dict.fromkeys(["email", "card", "ip", "phone", "address", "account"], 0)

    def add(kind: str, start: int, stop: int, valid: bool = True) -> None:
        end[kind] = stop
        if valid:
            spans.append((kind, start, stop))

    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= end["card"]:
                match = _CARD.match(text, at)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    add("card", at, match.end(), 12 <= len(digits) <= 19 and _luhn(digits))
            if at >= end["ip"]:
                match = _IP.match(text, at)
                if match:
                    parts = match[0].split(".")
                    add("ip", at, match.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts))
                else:
                    end["ip"] = _DIGITS.match(text, at).end()
        elif anchor == "at":
            start = at
            while start > end["email"] and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, last + 1) if start < at else None
            if match:
                add("email", start, match.end())
        elif anchor == "plus":
            match = _PHONE.match(text, at) if at >= end["phone"] else None
            if match:
                add("phone", at, match.end(), 9 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif anchor == "scheme":
            if at >= end["address"] and not text[at - 1:at].isalnum() and (match := _WEB.match(text, last + 1)):
                stop = match.end() - (len(match[0]) - len(match[0].rstrip(".,;:!?*")))
                personal = text[last] == ":" or _PERSONAL_WEB.match(text, last + 1, stop)
                add("address", at, stop, bool(personal) and stop > last + 1)
        elif at >= end["account"] and not text[at - 1:at].isalpha() and not text[last + 1:last + 2].isalpha():
            start = _AFTER_CUE.match(text, last + 1).end()
            if stop := _iban_end(text, start):
                add("account", start, stop)
            elif match := _NUMBER.match(text, start):
                add("account", start, match.end())
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by ``<KIND>``."""
    pieces, at = [], 0
    for kind, start, stop in spans:
        if start >= at:
            pieces += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, stop)
    return "".join(pieces) + text[at:]


def find_personal_data(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``personal_spans`` (kind, start, end) and ``masked_text`` to each row.

    Finds e-mail and IP addresses, payment cards, phone numbers, personal web
    addresses and the account numbers that follow a cue such as "IBAN". A null
    or empty text has no spans; its masked text is null or empty too. Columns
    of those names in the input are replaced.
    """
    def setup():
        anchors = _anchors()

        def compute(texts: list) -> tuple[list, list]:
            spans = [find_spans(x, anchors) if x else [] for x in texts]
            return ([[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans],
                    [mask(x, found) if found else x for x, found in zip(texts, spans)])
        return compute

    return computed(docs, text_column, [T.StructField("personal_spans", SPANS), T.StructField("masked_text", T.StringType())],
                    setup, keep)


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("personal_spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts, all spans, and a digest of the pattern-based ones."""
    found = find_personal_data(table(spark, source_dir, "documents"), keep=["doc_id"])
    base = KINDS[:4]
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(F.filter("personal_spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        listed(F.col("personal_spans")).alias("spans"))
