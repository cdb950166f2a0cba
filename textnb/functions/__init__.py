"""Column expressions shared by the operators."""

from textnb.functions.text import (
    ALPHA_LINE_PATTERN,
    INLINE_SPACE_PATTERN,
    KEY_SEPARATOR,
    TOKEN_PATTERN,
    clean_alpha_lines,
    decode_utf8,
    is_valid_utf8,
    key_doc_id,
    key_fold,
    key_has_label,
    key_label,
    one_word_per_line,
    single_space_tokens,
    text_or_empty,
    utc_date,
    whitespace_tokens,
)

__all__ = [
    "ALPHA_LINE_PATTERN",
    "INLINE_SPACE_PATTERN",
    "KEY_SEPARATOR",
    "TOKEN_PATTERN",
    "clean_alpha_lines",
    "decode_utf8",
    "is_valid_utf8",
    "key_doc_id",
    "key_fold",
    "key_has_label",
    "key_label",
    "one_word_per_line",
    "single_space_tokens",
    "text_or_empty",
    "utc_date",
    "whitespace_tokens",
]
