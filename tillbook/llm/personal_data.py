"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Every pattern takes time in proportion to the text, however long a run of digits or letters is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.llm.batches import derive

#: Characters before and after a span whose words count as near.
NEAR = 40
#: Spans of kinds that need support are kept from this score on.
LEAST = 0.5
#: What a word that supports or contradicts a kind adds to or takes from the score.
SUPPORT, DOUBT = 0.3, 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_email(text: str) -> bool:
    return "@" in text


def _is_address(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = re.sub("[ -]", "", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(re.sub("[^0-9]", "", text)) <= 15


def _is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_social_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    `pattern` may also match runs that hold none, so that the search goes on behind them; `confirms`
    refuses those.  A kind that is `certain` keeps every confirmed span, whatever its score.
    """

    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float
    certain: bool = True
    support: frozenset[str] = field(default_factory=frozenset)
    doubt: frozenset[str] = field(default_factory=frozenset)


KINDS = {
    "email": Kind(re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+"), _is_email, 0.9,
                  support=frozenset({"email", "e-mail", "mail", "contact"}), doubt=frozenset({"example", "noreply"})),
    "ip": Kind(re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+"), _is_address, 0.6,
               support=frozenset({"ip", "address", "host", "server"}), doubt=frozenset({"version", "release", "section"})),
    "card": Kind(re.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card, 0.7,
                 support=frozenset({"card", "credit", "visa", "mastercard", "payment"}), doubt=frozenset({"isbn", "order", "tracking"})),
    "phone": Kind(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, 0.7,
                  support=frozenset({"phone", "tel", "call", "mobile", "fax", "whatsapp"})),
    "iban": Kind(re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), _is_account, 0.8,
                 certain=False, support=frozenset({"iban", "account", "bank", "konto", "compte", "cuenta"})),
    "ssn": Kind(re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _is_social_number, 0.3,
                certain=False, support=frozenset({"ssn", "social", "security"}), doubt=frozenset({"order", "part", "isbn"})),
}
WORD = re.compile(r"\w+(?:-\w+)*")


def find_spans(text: str | None, kinds: dict[str, Kind] = KINDS) -> Iterator[Span]:
    """The spans of each kind in order, counted in code points, the end excluded; none of one kind overlap."""
    for name, kind in kinds.items():
        if not text or (name == "email" and "@" not in text):
            continue
        for match in kind.pattern.finditer(text):
            if kind.confirms(match.group()):
                score = _score(kind, text, *match.span())
                if kind.certain or score >= LEAST:
                    yield Span(name, *match.span(), score)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with `spans` in place of their text: an array of kind, start, end and score.

    Null and empty texts have none.  A column named like the new one is replaced.
    """
    fields = "spans array<struct<kind: string, start: int, end: int, score: double>>"
    return derive(docs, text, fields, lambda: lambda texts: [[[s._asdict() for s in find_spans(t)] for t in texts]])


def _score(kind: Kind, text: str, start: int, end: int) -> float:
    around = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
    near = set(WORD.findall(around))
    return round(min(1.0, max(0.0, kind.score + SUPPORT * bool(near & kind.support) - DOUBT * bool(near & kind.doubt))), 2)
