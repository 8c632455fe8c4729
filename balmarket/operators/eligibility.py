"""Eligibility predicates and country mapping, compiled from ``balmarket.rules``.

Each function returns a Column (or its SQL text, ``*_sql``) that is the
country code of an eligible row and NULL for any other row, so "eligible" is
simply ``country IS NOT NULL``. Rules are exact and case-sensitive; only the
lenient energy profile matches loosely.

By default the predicates read landed columns (null tokens already NULL).
With ``on_raw=True`` they read the raw text columns instead: no rule value is
a null token, so comparing raw text is exact, and only the area code and the
"product missing" test need the token conversion. The hourly jobs use the raw
form to drop ineligible lines before any other conversion runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import in_list_sql, isin_sql, null_if_token_sql, sql_string, strip_sql


def _product_sql(on_raw: bool) -> tuple[str, str]:
    """The product column and the "product missing" test, as SQL."""
    if on_raw:
        return "type_of_product", f"({null_if_token_sql('type_of_product')} IS NULL)"
    return "product", "(product IS NULL)"


def reserves_country_sql(
    areas: Mapping[str, tuple[str, ...]] = rules.RESERVES_AREAS, on_raw: bool = False
) -> str:
    """SQL: country of an eligible reserve row, else NULL (see :func:`reserves_country`)."""
    product, product_missing = _product_sql(on_raw)
    area = (
        f"coalesce({null_if_token_sql('area_map_code')}, {null_if_token_sql('map_code')})"
        if on_raw
        else "area_code"
    )
    type_ok = f"reserve_type IN {in_list_sql(rules.RESERVE_TYPES)}"
    daily = f"{type_ok} AND time_horizon = 'Daily' AND {product} = 'Standard'"
    arms = [
        f"WHEN {daily} AND {area} IN {in_list_sql(codes)} THEN {sql_string(country)}"
        for country, codes in areas.items()
        if country in rules.RESERVES_DAILY_STANDARD
    ]
    pl_codes = areas.get("PL", ())
    if pl_codes:
        arms.append(
            f"WHEN {type_ok} AND {area} IN {in_list_sql(pl_codes)} AND time_horizon = 'Hourly' "
            f"AND {product_missing} THEN 'PL'"
        )
    return "(CASE " + " ".join(arms) + " END)"


def reserves_country(
    areas: Mapping[str, tuple[str, ...]] = rules.RESERVES_AREAS, on_raw: bool = False
) -> Column:
    """Country of an eligible reserve row, else NULL.

    Eligible: reserve_type is the full FCR, aFRR or mFRR label, and either the
    area is a CZ/DE/AT/SK alias with horizon ``Daily`` and product
    ``Standard``, or the area is ``PL`` with horizon ``Hourly`` and no product.
    """
    return F.expr(reserves_country_sql(areas, on_raw))


def reserves_type_sql() -> str:
    return (
        f"(CASE reserve_type WHEN {sql_string(rules.FCR)} THEN 'FCR' "
        f"WHEN {sql_string(rules.AFRR)} THEN 'aFRR' WHEN {sql_string(rules.MFRR)} THEN 'mFRR' END)"
    )


def reserves_type() -> Column:
    """Short type of a reserve row: ``FCR``, ``aFRR`` or ``mFRR`` (exact labels)."""
    return F.expr(reserves_type_sql())


def energy_country_sql(profile: str = rules.STRICT, on_raw: bool = False) -> str:
    """SQL: country of an energy row eligible under ``profile``, else NULL."""
    product, product_missing = _product_sql(on_raw)
    if profile == rules.LENIENT:
        low = "lower(reserve_type)"
        type_ok = f"(contains({low}, 'afrr') OR contains({low}, 'mfrr'))"
        product_ok = f"({product_missing} OR {product} IN {in_list_sql(rules.LENIENT_PRODUCTS)})"
        country = (
            f"CASE WHEN map_code IN ('CZ', 'AT', 'PL') THEN map_code "
            f"WHEN startswith(map_code, {sql_string(rules.LENIENT_DE_PREFIX)}) THEN 'DE' END"
        )
        return f"(CASE WHEN {type_ok} AND {product_ok} THEN {country} END)"
    type_ok = f"reserve_type IN {in_list_sql(rules.ENERGY_TYPES)}"
    arms = [
        f"WHEN {type_ok} AND map_code IN {in_list_sql(codes)} "
        f"AND {product} = {sql_string(rules.ENERGY_PRODUCT[country])} THEN {sql_string(country)}"
        for country, codes in rules.energy_areas(profile).items()
    ]
    return "(CASE " + " ".join(arms) + " END)"


def energy_country(profile: str = rules.STRICT, on_raw: bool = False) -> Column:
    """Country of an energy row eligible under ``profile``, else NULL.

    strict: exact aFRR/mFRR label; CZ, AT and the strict German codes with
    ``Standard`` product, PL with ``Not Specified``, SK with ``Specific``.
    tso: as strict with ``DE(Amprion)_LU`` added to Germany and no SK.
    lenient: type mentions aFRR or mFRR in any case; code exactly CZ, AT or
    PL, or beginning ``DE``; product ``Standard``, ``Not Specified`` or missing.
    """
    return F.expr(energy_country_sql(profile, on_raw))


def energy_type_sql(profile: str = rules.STRICT) -> str:
    if profile == rules.LENIENT:
        low = f"lower({strip_sql('reserve_type')})"
        return f"(CASE WHEN contains({low}, 'afrr') THEN 'aFRR' WHEN contains({low}, 'mfrr') THEN 'mFRR' END)"
    return (
        f"(CASE reserve_type WHEN {sql_string(rules.AFRR)} THEN 'aFRR' "
        f"WHEN {sql_string(rules.MFRR)} THEN 'mFRR' END)"
    )


def energy_type(profile: str = rules.STRICT) -> Column:
    """Short type of an eligible energy row, ``aFRR`` or ``mFRR``.

    Strict and tso accept only the exact labels. Lenient trims the label and
    takes ``aFRR`` if it mentions afrr in any case, else ``mFRR`` if it
    mentions mfrr (so ``mFRR DA`` is mFRR and ``aFRR LS`` aFRR).
    """
    return F.expr(energy_type_sql(profile))


def raw_reserve_prefilter() -> Column:
    """Cheap filter on the raw reserve text that every eligible row passes.

    The full labels are not null tokens, so testing the raw column is exact;
    being a plain ``IN`` on a scanned column, it reaches the Parquet reader
    as a pushed filter.
    """
    return isin_sql("reserve_type", rules.RESERVE_TYPES)


def raw_energy_prefilter(profile: str = rules.STRICT) -> Column | None:
    """Pushable raw filter for strict and tso (exact labels); none for lenient."""
    if profile == rules.LENIENT:
        return None
    return isin_sql("reserve_type", rules.ENERGY_TYPES)
