"""Column expressions: labels, code normalisation and calendar helpers."""

from erario.functions.calendar import month_default, month_label, month_start, version_text
from erario.functions.codes import (
    amount_lenient, code_from_number, key_from_label, key_strip_decimal, strip_zeros,
)
from erario.functions.labels import (
    classifier_label, code_name_label, generic_label, project_label,
)

__all__ = [
    "amount_lenient", "classifier_label", "code_from_number", "code_name_label",
    "generic_label", "key_from_label", "key_strip_decimal", "month_default",
    "month_label", "month_start", "project_label", "strip_zeros", "version_text",
]
