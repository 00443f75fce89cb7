"""Brute-force reference implementations used to verify the core calculations."""


def is_word_character(text: str, index: int) -> bool:
    if not 0 <= index < len(text):
        return False
    return text[index].isalpha() or text[index].isdecimal() or text[index] == "_"


def starts_between_boundaries(text: str, term: str) -> list[int]:
    def is_boundary(index: int) -> bool:
        return is_word_character(text, index - 1) != is_word_character(text, index)

    return [
        start
        for start in _find_start_offsets(text, term)
        if is_boundary(start) and is_boundary(start + len(term))
    ]


def detached_starts(text: str, term: str) -> list[int]:
    return [
        start
        for start in _find_start_offsets(text, term)
        if term
        and not (
            is_word_character(text, start - 1)
            or is_word_character(text, start + len(term))
        )
    ]


def compute_rates(counts: list[int]) -> list[float]:
    rates, total, mean = [], 0, 0.0
    for num_buckets, count in enumerate(counts, start=1):
        total += count
        rates.append((total / num_buckets - mean) * 100 if mean else 0.0)
        mean = total / num_buckets
    return rates


def _find_start_offsets(text: str, term: str) -> list[int]:
    return [start for start in range(len(text) + 1) if text.startswith(term, start)]
