"""Eligibility rules: which raw lines feed the reports, and for which country.

The rules are data. Each rule set maps area codes to the five reported
countries; the eligibility predicates in ``balmarket.operators.eligibility``
compile them into Spark Column expressions, so a caller may pass a changed
rule set without touching the jobs.
"""

from __future__ import annotations

# Full reserve type labels used by both datasets.
FCR = "Frequency Containment Reserve (FCR)"
AFRR = "Automatic Frequency Restoration Reserve (aFRR)"
MFRR = "Manual Frequency Restoration Reserve (mFRR)"

RESERVE_TYPES = (FCR, AFRR, MFRR)
ENERGY_TYPES = (AFRR, MFRR)

# Reported countries, in report order.
COUNTRIES = ("CZ", "DE", "PL", "AT", "SK")

# Keywords that name the two datasets inside export file names.
RESERVES_KEYWORD = "AmountAndPricesPaidOfBalancingReservesUnderContract"
ENERGY_KEYWORD = "PricesOfActivatedBalancingEnergy"

# Reserve capacity: area aliases pooled into each country. CZ, DE, AT and SK
# rows must be Daily horizon and Standard product; PL rows Hourly with no product.
RESERVES_AREAS = {
    "CZ": ("CZ", "CZ-CEPS", "CZ_CEPS", "CZ_CEPS_SCA"),
    "DE": (
        "DE_TransnetBW_SCA",
        "DE_TransnetBW",
        "DE_50HzT",
        "DE_TenneT_GER",
        "DE_Amprion",
        "DE",
        "DE-LU",
        "DE_LU",
    ),
    "AT": ("AT", "AT-APG", "AT_APG", "AT_APG_SCA"),
    "SK": ("SK", "SK-SEPS", "SK_SEPS", "SK_SEPS_SCA"),
    "PL": ("PL",),
}
RESERVES_DAILY_STANDARD = ("CZ", "DE", "AT", "SK")

# Activated energy, strict profile: German codes pooled into DE; the other
# countries match only their bare code.
ENERGY_STRICT_DE = (
    "DE_TransnetBW",
    "DE",
    "DE-LU",
    "DE_LU",
    "DE_50HzT",
    "DE_TenneT_GER",
    "DE_Amprion",
)
# The tso profile adds the Amprion/Luxembourg code and drops Slovakia.
ENERGY_TSO_DE = ENERGY_STRICT_DE + ("DE(Amprion)_LU",)

STRICT = "strict"
TSO = "tso"
LENIENT = "lenient"
PROFILES = (STRICT, TSO, LENIENT)

# Product required per country under the strict and tso profiles.
ENERGY_PRODUCT = {"CZ": "Standard", "DE": "Standard", "AT": "Standard", "PL": "Not Specified", "SK": "Specific"}

# Lenient profile: products accepted (missing is accepted too) and the prefix
# that makes any code German.
LENIENT_PRODUCTS = ("Standard", "Not Specified")
LENIENT_DE_PREFIX = "DE"


def energy_areas(profile: str) -> dict[str, tuple[str, ...]]:
    """Country -> exact area codes for the strict and tso energy profiles."""
    if profile == STRICT:
        return {"CZ": ("CZ",), "DE": ENERGY_STRICT_DE, "PL": ("PL",), "AT": ("AT",), "SK": ("SK",)}
    if profile == TSO:
        return {"CZ": ("CZ",), "DE": ENERGY_TSO_DE, "PL": ("PL",), "AT": ("AT",)}
    raise ValueError(f"profile {profile!r} has no fixed area list")
