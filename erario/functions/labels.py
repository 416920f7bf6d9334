"""Report labels built from ledger codes and names.

Labels use plain concatenation, so a single NULL part makes the whole label
NULL, and distinct raw codes may produce the same label (the code is trimmed,
the name is not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions._util import as_col


def code_name_label(code, name) -> Column:
    """'016. NAME': trimmed code, a dot and a space, then the name as written."""
    return F.concat(F.trim(as_col(code)), F.lit(". "), as_col(name))


def generic_label(transaction, generic, generic_name) -> Column:
    """'2.6.NAME': trimmed transaction type and generic codes, then the name, no spaces."""
    return F.concat(F.trim(as_col(transaction)), F.lit("."), F.trim(as_col(generic)),
                    F.lit("."), as_col(generic_name))


CLASSIFIER_PARTS = ("tipo_transaccion", "generica", "subgenerica", "subgenerica_det",
                    "especifica", "especifica_det", "especifica_det_nombre")


def classifier_label(*parts) -> Column:
    """Dotted classifier path of the non-NULL parts, untrimmed; all NULL gives ''."""
    cols = parts or CLASSIFIER_PARTS
    return F.concat_ws(".", *[as_col(p) for p in cols])


def project_label(kind_name, code, name) -> Column:
    """code_name_label of the project when the trimmed type name is 'PROYECTO', else NULL."""
    return F.when(F.trim(as_col(kind_name)) == F.lit("PROYECTO"), code_name_label(code, name))
