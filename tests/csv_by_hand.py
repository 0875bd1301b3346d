"""A slow, character-by-character reference parser for the CSV dialect, used to test the readers."""

import random


def reference_parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Return the records in ``text`` and whether it ends in an unterminated quoted field."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for character in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        line += character
        if character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "quoted" or (character == '"' and state == "closed"):
            fields[-1] += character
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "start"
        elif character in "\r\n":
            if line.strip(" \t\r\n"):
                records.append(fields)
            fields, line, state = [""], "", "start"
        else:
            fields[-1] += character
            state = "plain"
    return records, state == "quoted"


def random_csv_texts(count: int, max_length: int, seed: int) -> list[str]:
    """Generate random strings with a high proportion of CSV special characters."""
    rng = random.Random(seed)
    tokens = [*'"",,\n\n\r \tab\\\xe9\x85', "\r\n"]
    return [
        "".join(rng.choices(tokens, k=rng.randrange(max_length))) for _ in range(count)
    ]
