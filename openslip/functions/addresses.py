"""Extract e-mail addresses from free text and parse their components."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName, to_column
from openslip.functions.patterns import char_class

# The address grammar of RFC 822, section 6.1, without comments. All quantifiers are possessive:
# the grammar never needs to backtrack, and this lets Java match without growing the stack.
_SPECIALS = r'()<>@,;:\\".\[\]'
_ATOM_CHARACTER = rf"[^{_SPECIALS} \x00-\x19]"
_LINE_FOLD = r"\r\n[ \t]"
_FOLDING_WHITESPACE = rf"(?:[ \t]|{_LINE_FOLD})*+"
_ATOM = rf"{_ATOM_CHARACTER}++(?![^{_SPECIALS} \t\r]|\r(?!\n[ \t]))"
_QUOTED_PAIR = r"\\[^\n]"
_QUOTED_STRING = rf'"(?:[^"\\\r]++|{_QUOTED_PAIR}|{_LINE_FOLD})*+"'
_DOMAIN_LITERAL = rf"\[(?:[^\[\]\\\r]++|{_QUOTED_PAIR})*+\]"


def _delimited_pattern(item: str, separator: str) -> str:
    return rf"{item}(?:{separator}{_FOLDING_WHITESPACE}{item})*+"


_WORD = rf"(?:{_ATOM}|{_QUOTED_STRING}){_FOLDING_WHITESPACE}"
_PHRASE = rf"(?:{_WORD})*+"
_DOMAIN = _delimited_pattern(
    rf"(?:{_ATOM}|{_DOMAIN_LITERAL}){_FOLDING_WHITESPACE}", r"\."
)
_AT_DOMAIN = rf"@{_FOLDING_WHITESPACE}{_DOMAIN}"
_ADDR_SPEC = _delimited_pattern(_WORD, r"\.") + _AT_DOMAIN
_ROUTE = rf"@{_DOMAIN}(?:,{_AT_DOMAIN})*+:{_FOLDING_WHITESPACE}"
_ROUTE_ADDR = rf"<{_FOLDING_WHITESPACE}(?:{_ROUTE})?+{_ADDR_SPEC}>{_FOLDING_WHITESPACE}"
_MAILBOX = rf"(?:{_ADDR_SPEC}|{_PHRASE}{_ROUTE_ADDR})"
# Unicode whitespace may follow a group's commas and semicolon. Some of it can also form the entire next atom.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_GROUP_COMMA = (
    rf",{_SPACE}*(?:(?!{_SPACE})|(?={_ATOM_CHARACTER}{_FOLDING_WHITESPACE}[.@]))"
)
_GROUP_MEMBERS = (
    rf":{_FOLDING_WHITESPACE}(?:{_MAILBOX}(?:{_GROUP_COMMA}{_MAILBOX})*+)?+;{_SPACE}*+"
)

# An address that matches just after a word, after "word.", or from an escaped quote also matches from the start
# of that word or string. Skipping these start positions preserves the leftmost match and avoids rescanning
# a long phrase once per word.
_UP_TO_NEXT_QUOTE = rf'(?:[^"\\\r]++|\\[^\n"]|{_LINE_FOLD})*+'
_PRECEDING_QUOTED_STRING = rf'"(?={_UP_TO_NEXT_QUOTE}")[^"]{{0,2000}}"'
_NOT_IN_STRING = rf'(?!(?<=\\)"(?<="(?={_UP_TO_NEXT_QUOTE}\\")[^"]{{1,2000}}"))'
_NOT_AFTER_ATOM = rf"(?<!{_ATOM_CHARACTER})"
_NOT_AFTER_STRING = rf'(?!(?<=")(?<![^\\]\\")(?<={_PRECEDING_QUOTED_STRING}))'
_DOT = r"[ \t]{0,8}\."
_NOT_AFTER_DOT = rf'(?!(?<=\.)(?:(?<={_ATOM_CHARACTER}{_DOT})|(?<="{_DOT})(?<={_PRECEDING_QUOTED_STRING}{_DOT})))'
_ADDRESS = (
    rf"(?<![ \t]){_NOT_IN_STRING}(?:"
    rf"(?:{_NOT_AFTER_ATOM}|(?!{_ATOM_CHARACTER})){_NOT_AFTER_DOT}{_FOLDING_WHITESPACE}{_ADDR_SPEC}"
    rf"|{_NOT_AFTER_ATOM}{_NOT_AFTER_STRING}{_FOLDING_WHITESPACE}{_PHRASE}(?:{_ROUTE_ADDR}|{_GROUP_MEMBERS}))"
)

# Fast path: most values are a single plain address, and an anchored match is much faster than a full search.
_PLAIN = ascii_letters + digits + "_+-'"
_PLAIN_DOTTED = rf"{char_class(_PLAIN)}+(?:\.{char_class(_PLAIN)}+)*+"
_PLAIN_ADDR_SPEC = f"{_PLAIN_DOTTED}@{_PLAIN_DOTTED}"
_PLAIN_NAME = f'(?:"{char_class(_PLAIN + " ,.")}*" ?|{char_class(_PLAIN + " ")}*)'
_PLAIN_ADDRESS = rf"^(?:{_PLAIN_ADDR_SPEC}|{_PLAIN_NAME}<{_PLAIN_ADDR_SPEC}>)\z"
_LOWERCASE_MAILBOX = rf"^{char_class(ascii_lowercase + digits + '_+-.@')}*\z"


def extract_address(text: ColumnOrName) -> Column:
    """Extract the first RFC 822 address, including its display name, brackets and whitespace, or null if none."""
    text = to_column(text)
    may_have_address = text.contains("@") | text.contains(";")
    return F.when(text.rlike(_PLAIN_ADDRESS), text).when(
        may_have_address, F.regexp_substr(text, F.lit(_ADDRESS))
    )


def domain_as_written(address: ColumnOrName) -> Column:
    """Extract the raw domain between the first ``@`` and the first ``>``, without trimming or lowercasing.

    This is the grouping key for the domain ranking. Extraction starts at the beginning if there is no
    ``@`` and runs to the end if there is no ``>``. Returns null if the ``>`` precedes the ``@``.
    """
    at_pos = F.instr(address, "@")
    before_bracket = F.substring_index(address, ">", 1)
    return F.when(
        at_pos <= F.length(before_bracket), F.substr(before_bracket, at_pos + 1)
    )


def extract_mailbox(address: ColumnOrName) -> Column:
    """Extract the text between the first ``<`` and the next ``>``, falling back to the full value, and trim spaces."""
    bracketed_text = F.substring_index(_after_bracket(address), ">", 1)
    return F.trim(
        F.when(_has_brackets(address), bracketed_text).otherwise(to_column(address))
    )


def normalize_recipient(mailbox: ColumnOrName) -> Column:
    """Lowercase ASCII letters so case variants map to the same recipient. Returns null if there is no ``@``."""
    mailbox = to_column(mailbox)
    return (
        F.when(~mailbox.contains("@"), None)
        .when(mailbox.rlike(_LOWERCASE_MAILBOX), mailbox)
        .otherwise(F.translate(mailbox, ascii_uppercase, ascii_lowercase))
    )


def recipient_of(address: ColumnOrName) -> Column:
    """Return the normalized mailbox that identifies an address's recipient."""
    return normalize_recipient(extract_mailbox(address))


def extract_domain(recipient: ColumnOrName) -> Column:
    """Extract the part of a recipient after its last ``@``."""
    return F.substring_index(recipient, "@", -1)


def extract_local_part(recipient: ColumnOrName) -> Column:
    """Extract the part of a recipient before its last ``@``."""
    return F.left(
        recipient, F.length(recipient) - F.length(extract_domain(recipient)) - 1
    )


def display_name_of(address: ColumnOrName) -> Column:
    """Extract the display name before ``<mailbox>``, without surrounding whitespace and quotes, or null if empty."""
    name = F.btrim(F.substring_index(address, "<", 1), F.lit(" \t\r\n"))
    return F.when(
        _has_brackets(address) & ~name.isin("", '""'),
        F.regexp_replace(name, r'(?s)^"(.*)"\z', "$1"),
    )


def _after_bracket(address: ColumnOrName) -> Column:
    return F.substr(address, F.instr(address, "<") + 1)


def _has_brackets(address: ColumnOrName) -> Column:
    return to_column(address).contains("<") & _after_bracket(address).contains(">")
