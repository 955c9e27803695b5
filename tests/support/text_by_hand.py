"""Reference implementations of the field-level rules, written for clarity rather than speed."""

import json
import re
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cache

_SPECIALS = '()<>@,;:\\".[]'
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_DATE_PATTERNS = (
    r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)([ T](?P<h>\d\d):(?P<n>\d\d)(:(?P<s>\d\d)(\.(?P<f>\d{1,6}))?)?"
    r"(Z|(?P<sign>[+-])(?P<oh>\d\d):(?P<om>\d\d))?)?",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})( (?P<h>\d\d?):(?P<n>\d\d)(:(?P<s>\d\d))?)?",
    r"((Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?(?P<d>\d\d?) (?P<m>[A-Za-z]{3}) (?P<y>\d{4}) "
    r"(?P<h>\d\d):(?P<n>\d\d):(?P<s>\d\d) (?P<sign>[+-])(?P<oh>\d\d)(?P<om>\d\d)",
)


def parse_date_with_status(text: str | None) -> tuple[datetime | None, str]:
    text = (text or "").strip(" ")
    if not text:
        return None, "missing"
    for pattern in _DATE_PATTERNS:
        if match := re.fullmatch(pattern, text, re.ASCII):
            parts = {"f": "0", "sign": "+", "oh": "0", "om": "0"} | match.groupdict("0")
            try:
                month = (
                    int(parts["m"])
                    if parts["m"].isdigit()
                    else _MONTHS.index(parts["m"]) + 1
                )
                local = datetime(
                    int(parts["y"]),
                    month,
                    *(int(parts[n]) for n in "dhns"),
                    int(parts["f"].ljust(6, "0")),
                )
            except ValueError:
                break
            if int(parts["oh"]) < 24 and int(parts["om"]) < 60:
                offset = timedelta(hours=int(parts["oh"]), minutes=int(parts["om"]))
                return (
                    local + offset if parts["sign"] == "-" else local - offset
                ), "ok"
    return None, "bad"


def parse_loaded_amount(text: str | None) -> float | None:
    match = re.search(r"[0-9]+\.[0-9]+", text or "")
    return float(match[0]) if match else None


def recipient(address: str | None) -> str | None:
    _, bracket, rest = (address or "").partition("<")
    mailbox = (
        rest.partition(">")[0] if bracket and ">" in rest else address or ""
    ).strip(" ")
    return (
        "".join(c.lower() if c.isascii() else c for c in mailbox)
        if "@" in mailbox
        else None
    )


def extract_raw_domain(address: str | None) -> str | None:
    if address is None or 0 <= address.find(">") < address.find("@"):
        return None
    return address.partition(">")[0][address.find("@") + 1 :]


def parse_json_object(text: str | None) -> list[tuple[str, object]] | None:
    """Return the top-level pairs in order, including duplicate keys, or None if not strictly one JSON object."""

    class Pairs(list):
        pass

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text or "", object_pairs_hook=Pairs, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(parsed, Pairs):
        return None
    return [(key, {} if isinstance(value, Pairs) else value) for key, value in parsed]


def edit_distance(source: str, target: str, at_most: int) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        if min(row) >= at_most:
            break
    return min(row[-1], at_most)


Rule = Callable[[set[int]], set[int]]


@cache
def first_address(text: str | None) -> str | None:
    """Return the leftmost-longest address match. Each grammar rule maps start positions to all possible ends."""
    if text is None:
        return None

    def token(pattern: str) -> Rule:
        compiled = re.compile(pattern)
        return lambda starts: {
            match.end() for start in starts if (match := compiled.match(text, start))
        }

    def sequence(*rules: Rule) -> Rule:
        def apply(positions: set[int]) -> set[int]:
            for rule in rules:
                positions = positions and rule(positions)
            return positions

        return apply

    def choice(*rules: Rule) -> Rule:
        return lambda starts: set().union(*(rule(starts) for rule in rules))

    def many(rule: Rule) -> Rule:
        def apply(starts: set[int]) -> set[int]:
            reached, frontier = set(starts), starts
            while frontier := rule(frontier) - reached:
                reached |= frontier
            return reached

        return apply

    folding_whitespace = many(token(r"(\r\n)?[ \t]"))

    def symbol(character: str) -> Rule:
        return sequence(token(re.escape(character)), folding_whitespace)

    def separated_by(item: Rule, separator: str) -> Rule:
        return sequence(item, many(sequence(symbol(separator), item)))

    specials = re.escape(_SPECIALS)
    atom = token(rf"[^{specials} \x00-\x19]+(?=(\r\n)?[ \t]|[{specials}]|\Z)")
    word = sequence(
        choice(atom, token(r'"([^"\\\r]|\\.|\r\n[ \t])*"')), folding_whitespace
    )
    domain = separated_by(
        sequence(choice(atom, token(r"\[([^\[\]\\\r]|\\.)*\]")), folding_whitespace),
        ".",
    )
    addr_spec = sequence(separated_by(word, "."), symbol("@"), domain)
    route = choice(
        sequence(),
        sequence(
            token("@"),
            domain,
            many(sequence(token(","), symbol("@"), domain)),
            symbol(":"),
        ),
    )
    mailbox = choice(
        addr_spec, sequence(many(word), symbol("<"), route, addr_spec, symbol(">"))
    )
    whitespace = many(token(r"\s"))
    members = choice(
        sequence(), sequence(mailbox, many(sequence(token(","), whitespace, mailbox)))
    )
    group = sequence(many(word), symbol(":"), members, token(";"), whitespace)
    for start in range(len(text)):
        if ends := sequence(folding_whitespace, choice(mailbox, group))({start}):
            return text[start : max(ends)]
    return None
