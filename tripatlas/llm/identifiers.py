"""PII detection rules for direct identifiers: email addresses, IP addresses, card numbers and phone numbers."""

import regex

from tripatlas.llm.spans import Rule


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: regex.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    """Check that the match has a valid card number length and Luhn checksum."""
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not affect results. They avoid retrying a failed match at every character of a long run.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@[A-Za-z0-9-]",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9](\.[0-9]+){3}",
        accepts=_is_ip_address,
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]([ -]?[0-9]){11}",
        accepts=_is_card_number,
    ),
    Rule(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", hint=r"\+[0-9]", accepts=_is_phone_number
    ),
)
