"""Spanish tax-id classification (NIF, NIE, CIF) as one native expression.

The check letter of a personal id is LETTERS[n mod 23], where n is the number
formed by the digits (for a foreigner id, X, Y, Z read as 0, 1, 2 first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closewise.functions.frames import let

# Check letters of Spanish personal tax ids, indexed by n mod 23.
LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# First letters of company tax ids (CIF).
COMPANY_FIRST = "ABCDEFGHJNPQRSUVW"

VALID = "valid"
EMPTY = "vacio"
SHORT = "corto"
LONG = "largo"
SPECIAL = "caracteres_especiales"
CIF_BAD = "cif_malformado"
NIE_LETTER = "nie_letra_incorrecta"
NIE_BAD = "nie_malformado"
WRONG_LETTER = "letra_incorrecta"
NO_LETTER = "sin_letra"
TWO_LETTERS = "dos_letras"
UNKNOWN = "formato_desconocido"

# Order in which invalid classes contribute examples to the invalid-id finding.
INVALID_SAMPLE_ORDER = [NO_LETTER, WRONG_LETTER, SPECIAL, SHORT, LONG, UNKNOWN,
                        CIF_BAD, NIE_BAD, NIE_LETTER, TWO_LETTERS]
LETTER_CLASSES = [NO_LETTER, WRONG_LETTER, NIE_LETTER]


def cleaned(tax_id: Column) -> Column:
    """The id without Unicode white space, '.', '-', ',' and '/', upper-cased."""
    return F.upper(F.regexp_replace(tax_id, r"(?U)[\s.\-,/]", ""))


def _letter(n: Column) -> Column:
    return F.substr(F.lit(LETTERS), F.pmod(n, F.lit(23)) + 1, F.lit(1))


def _classify(tax_id: Column, s: Column) -> Column:
    n_len = F.length(s)
    last = F.substring(s, -1, 1)
    body = F.substr(s, F.lit(1), n_len - 1)
    first = F.substring(s, 1, 1)
    nie_n = F.concat(F.translate(first, "XYZ", "012"), F.substr(s, F.lit(2), n_len - 2)).try_cast("bigint")
    nif_n = body.try_cast("bigint")
    cls = (
        F.when(tax_id.isNull() | (s == ""), F.lit(EMPTY))
        .when(n_len < 8, F.lit(SHORT))
        .when(n_len > 11, F.lit(LONG))
        .when(~s.rlike("^[A-Z0-9]+$"), F.lit(SPECIAL))
        .when(first.isin(*COMPANY_FIRST),
              F.when((n_len == 9) & F.substring(s, 2, 7).rlike("^[0-9]{7}$"), F.lit(VALID))
              .otherwise(F.lit(CIF_BAD)))
        .when(first.isin("X", "Y", "Z"),
              F.when(s.rlike("^[XYZ][0-9]+[A-Z]$"),
                     F.when(last == _letter(nie_n), F.lit(VALID)).otherwise(F.lit(NIE_LETTER)))
              .otherwise(F.lit(NIE_BAD)))
        .when(s.rlike("^[0-9]+[A-Z]$"),
              F.when(last == _letter(nif_n), F.lit(VALID)).otherwise(F.lit(WRONG_LETTER)))
        .when(s.rlike("^[0-9]{8}$"), F.lit(NO_LETTER))
        .when(s.rlike("^[A-Z].*[A-Z]$"), F.lit(TWO_LETTERS))
        .otherwise(F.lit(UNKNOWN))
    )

    def with_class(c: Column) -> Column:
        suggestion = (
            F.when(c == NO_LETTER, F.concat(s, _letter(s.try_cast("bigint"))))
            .when(c == WRONG_LETTER, F.concat(body, _letter(nif_n)))
            .when(c == NIE_LETTER, F.concat(body, _letter(nie_n)))
        )
        return F.struct(F.when(tax_id.isNotNull(), s).alias("cleaned"), c.alias("class"),
                        suggestion.alias("suggestion"))

    return let(cls, with_class)


def classify(tax_id: Column) -> Column:
    """struct<cleaned, class, suggestion> for a raw tax-id cell."""
    return let(tax_id, lambda t: let(cleaned(t), lambda s: _classify(t, s)))
