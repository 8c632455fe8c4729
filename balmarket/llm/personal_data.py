"""Finds and masks personal data in texts, by exact rules and by a sequence model.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers
of the usual form. A conditional random field over word shapes adds what the
rules miss, such as keys and numbers written otherwise. It looks at words with
a digit or an @, at words given as a password or key, and at addresses spelled
out with "at" and "dot".
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.crf import ChainModel
from balmarket.llm.pii_examples import EXAMPLES
from balmarket.llm.text import per_text
from balmarket.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
RULED = KINDS[:4]

# What comes before a password or key, and an address in words.
CUE = r"(?i:pass(?:word|wd|phrase)|secret|token|key)[\"']?\s?[:=]\s?[\"']?"
SPELLED = r"(?<!\S)\S++ [(\[]?at[)\]]? \S++(?: [(\[]?dot[)\]]? \S++)++"
EVIDENCE = re.compile(f"[0-9@]|{CUE}|[ (\\[]dot[ )\\]]".encode())
# Everything that can stand before an @, and a domain after it.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its start, as it would fail from any later digit too.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

# Words end at blanks and at what parts the fields of code and data. Some hold a digit or an @.
INSIDE = r"[^\s\"'{}<>,;=&|]"
WORD = re.compile(f"{INSIDE}++")
MARKED = re.compile(f"(?<!{INSIDE})(?:(?![0-9@]){INSIDE})*+[0-9@]{INSIDE}*+")
CUED, IN_WORDS = re.compile(f"{CUE}({INSIDE}++)"), re.compile(SPELLED)
# What surrounds a word's core.
EDGE = "\"'<>()[]{}.,;:!?#*$%&|"

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as in card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses around each @, the part before it reaching back as far as the last address."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
            free = domain.end()
        at = text.find("@", at + 1)
    return found


def ruled_spans(text: str) -> list[Span]:
    """Spans that the rules find, by start and then kind."""
    found = emails(text)
    for match in IP.finditer(text):
        # Long runs of digits would be slow to turn into numbers.
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for kind, rule, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for match in rule.finditer(text):
            digits = NO_DIGIT.sub("", match[0])
            if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def shape(word: str) -> str:
    """The word with runs of letters as x, of digits as 0, and of hexadecimal characters that mix both as h.

    What repeats at once is given once, so long words have short shapes too.
    """
    if len(word) >= 16 and re.fullmatch(r"[0-9a-fA-F]+", word) and not word.isdigit():
        return "h"
    return re.sub(r"(..)\1+", r"\1", re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "x", word)))


def features(word: str, before: list[str]) -> list[str]:
    core = word.strip(EDGE)
    digits = sum(c.isdigit() for c in core)
    found = [
        "always", f"shape={shape(core)}", f"digits={min(digits, 20) // 2}", f"size={min(len(core), 40) // 4}",
        f"plus={core[:1] == '+'}", f"at={'@' in core[1:-1]}", f"dots={min(core.count('.'), 4)}",
        f"mixed={digits > 0 and any(c.isalpha() for c in core) and len(core) >= 12}",
    ]
    if core.isalpha():
        found += [f"letters={min(len(core), 18) // 6}", f"joins={core.lower() in ('at', 'dot')}"]
    return found + [f"before={w.strip(EDGE).lower()}" for w in before if w.strip(EDGE)]


def sequences(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """Runs of neighbouring words that may be personal data: (start, end, features) of each word."""
    places = {match.span() for match in MARKED.finditer(text)} | {match.span(1) for match in CUED.finditer(text)}
    for match in IN_WORDS.finditer(text):
        places.update(word.span() for word in WORD.finditer(text, *match.span()))
    runs: list[list[tuple[int, int, list[str]]]] = []
    for start, end in sorted(places):
        before = WORD.findall(text, max(0, start - 40), start)[-2:]
        word = (start, end, features(text[start:end], before))
        if runs and start - runs[-1][-1][1] == 1:
            runs[-1].append(word)
        else:
            runs.append([word])
    return runs


def labelled_examples(lines: list[str]) -> tuple[list, list[list[str]]]:
    """Token features and tags of the passages' runs."""
    found, tags = [], []
    for line in lines:
        text, spans, at = "", [], 0
        for mark in re.finditer(r"\[(\w+) ([^\]]+)\]", line):
            text += line[at : mark.start()]
            spans.append((len(text), len(text) + len(mark[2]), mark[1]))
            text, at = text + mark[2], mark.end()
        text += line[at:]
        for run in sequences(text):
            own, last = [], None
            for start, end, _ in run:
                span = next((s for s in spans if start < s[1] and s[0] < end), None)
                own.append("O" if span is None else f"{'I' if span is last else 'B'}-{span[2]}")
                last = span
            found.append([f for _, _, f in run])
            tags.append(own)
    return found, tags


def train(lines: list[str] = EXAMPLES) -> ChainModel:
    tags = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]
    return ChainModel(tags).fit(*labelled_examples(lines))


def modelled_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Spans that the model finds in each text, without the punctuation around them."""
    runs = [sequences(t) for t in texts]
    tags = iter(model.decode([[f for _, _, f in run] for own in runs for run in own]))
    found: list[list[Span]] = []
    for text, own in zip(texts, runs):
        spans: list[Span] = []
        for run in own:
            for (start, end, _), tag in zip(run, next(tags)):
                if tag[0] == "I" and spans:
                    spans[-1] = (spans[-1][0], end, tag[2:])
                elif tag != "O":
                    spans.append((start, end, tag[2:]))
        trimmed = []
        for start, end, kind in spans:
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip(EDGE)), end - len(value) + len(value.rstrip(EDGE))
            # A number that fails the check digit is no card, whatever it looks like.
            if start < end and (kind != "card" or luhn(NO_DIGIT.sub("", text[start:end]))):
                trimmed.append((start, end, kind))
        found.append(trimmed)
    return found


def all_spans(texts: list[bytes], model: ChainModel) -> list[tuple[str, list[Span], list[Span]]]:
    """(text, spans by rule, all spans) of each text; a model's span that touches a rule's is left out."""
    decoded = [t.decode("utf-8", "replace") if EVIDENCE.search(t) else "" for t in texts]
    result = []
    for text, added in zip(decoded, modelled_spans(decoded, model)):
        base = ruled_spans(text) if text else []
        taken = sorted((start, end) for start, end, _ in base)
        new, i = [], 0
        for span in added:
            while i < len(taken) and taken[i][1] <= span[0]:
                i += 1
            if all(end <= span[0] or start >= span[1] for start, end in taken[i : i + len(RULED)]):
                new.append(span)
        result.append((text, base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))))
    return result


SPAN = "struct<kind string, start bigint, end bigint>"


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Adds to every row a struct of two span lists: ``base`` by the rules, ``spans`` by rules and model.

    A span has its kind and its place in code points, the end exclusive; lists
    are in order of start, then kind. Null and empty texts have no spans. A
    column named like ``into`` is replaced.
    """
    model = train()

    def start():
        def find(texts: list[bytes]) -> dict:
            found = all_spans(texts, model)
            rows = [[[{"kind": k, "start": a, "end": b} for a, b, k in part] for part in own[1:]] for own in found]
            return {"base": [base for base, _ in rows], "spans": [spans for _, spans in rows]}

        return find

    return docs.withColumn(into, per_text(f"base array<{SPAN}>, spans array<{SPAN}>", start)(text))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans are masked together."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind; a null text stays null."""
    model = train()

    def start():
        def mask(texts: list[bytes]) -> dict:
            found = all_spans(texts, model)
            clean = [masked(own, spans).encode() if spans else raw for raw, (own, _, spans) in zip(texts, found)]
            return {"text": pa.array(clean, pa.binary()).cast(pa.string())}

        return mask

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), per_text("text string", start)(text)["text"]))


def _listed(spans):
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str):
    return F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in RULED),
        F.sha2(_listed("personal.base"), 256).alias("base_sha256"), _listed("personal.spans").alias("spans"),
    )
