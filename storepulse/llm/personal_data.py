"""Personal data in texts: cues are found by one automaton, parsers then fix the borders."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban")
#: Kinds that every text is counted for; the others are extra.
BASE = KINDS[:4]

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A user name and password before the host of an address.
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9]")
IBAN = re.compile(r"[\s:]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b")


def _passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _passes_iban(text: str) -> bool:
    """Whether an account number's check digits are right."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _cues() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue, kind in {"@": "email", "+": "phone", "://": "login", "IBAN": "iban", **dict.fromkeys("0123456789", "digit")}.items():
        automaton.add_word(cue, kind)
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str, cues: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of each finding, in that order.

    Findings of one kind never overlap; the leftmost counts. Numbers that fail their check
    are no findings, and the search for their kind goes on behind them.
    """
    found = []
    past = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))

    for at, cue in cues.iter(text):
        if cue == "digit":
            if at >= past["card"]:
                run = DIGIT_RUN.match(text, at)
                past["card"] = run.end() if run else at + 1
                if run and 12 <= len(digits := re.sub("[ -]", "", run[0])) <= 19 and _passes_luhn(digits):
                    add("card", at, run.end())
            if at >= past["ip"]:
                parts = IP.match(text, at)
                if parts:
                    past["ip"] = parts.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[0].split(".")):
                        add("ip", at, parts.end())
                else:
                    while at < len(text) and text[at] in "0123456789":
                        at += 1
                    past["ip"] = at
        elif cue == "email":
            start = at
            while start > past["email"] and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start < at and (host := EMAIL_HOST.match(text, at)):
                add("email", start, host.end())
                past["email"] = host.end()
        elif cue == "phone":
            if number := PHONE.match(text, at):
                if 9 <= sum(c in "0123456789" for c in number[0]) <= 15:
                    add("phone", at, number.end())
        elif cue == "login":
            if login := LOGIN.match(text, at - 2):
                add("login", login.start(1), login.end(1))
        elif (account := IBAN.match(text, at + 1)) and _passes_iban(account[1]):
            add("iban", account.start(1), account.end(1))
    return sorted(found)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of the personal data in each whole text.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans). `spans` lists
    kind:start:end by start, then kind, joined by commas, in code points with the end
    exclusive; `base_sha256` is the SHA-256 sum of that list for the counted kinds alone.
    Further kinds are logins within addresses and checked account numbers after "IBAN".
    A null text is empty and has none. `docs` needs `doc_id` and `text`; other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = _cues()
        for batch in batches:
            counts: list[list[int]] = [[] for _ in BASE]
            digests, spans = [], []
            for i in range(len(batch)):
                found = find_personal_data(batch.column(1)[i].as_py() or "", cues)
                written = [f"{KINDS[k]}:{start}:{end}" for start, k, end in found]
                base = ",".join(w for w, (_, k, _) in zip(written, found, strict=True) if k < len(BASE))
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                spans.append(",".join(written))
                for k, column in enumerate(counts):
                    column.append(sum(f[1] == k for f in found))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in BASE), "base_sha256", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
