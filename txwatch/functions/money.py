"""Amount and currency helpers. Amounts are compared as received, but summed as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_CEILING = 1e12

# Active ISO 4217 alphabetic currency codes.
ISO_CURRENCIES = tuple("""
    AED AFN ALL AMD AOA ARS AUD AWG AZN BAM BBD BDT BGN BHD BIF BMD BND BOB BOV BRL BSD BTN BWP BYN BZD
    CAD CDF CHE CHF CHW CLF CLP CNY COP COU CRC CUP CVE CZK DJF DKK DOP DZD EGP ERN ETB EUR FJD FKP GBP
    GEL GHS GIP GMD GNF GTQ GYD HKD HNL HTG HUF IDR ILS INR IQD IRR ISK JMD JOD JPY KES KGS KHR KMF KPW
    KRW KWD KYD KZT LAK LBP LKR LRD LSL LYD MAD MDL MGA MKD MMK MNT MOP MRU MUR MVR MWK MXN MXV MYR MZN
    NAD NGN NIO NOK NPR NZD OMR PAB PEN PGK PHP PKR PLN PYG QAR RON RSD RUB RWF SAR SBD SCR SDG SEK SGD
    SHP SLE SOS SRD SSP STN SVC SYP SZL THB TJS TMT TND TOP TRY TTD TWD TZS UAH UGX USD USN UYI UYU UYW
    UZS VED VES VND VUV WST XAF XAG XAU XBA XBB XBC XBD XCD XCG XDR XOF XPD XPF XPT XSU XTS XUA XXX YER
    ZAR ZMW ZWG
    """.split())


def is_usable_amount(amount: Column) -> Column:
    """Return whether an amount is finite and small enough in magnitude to sum safely; never null."""
    return F.coalesce(F.abs(amount) < AMOUNT_CEILING, F.lit(False))


def is_valid_amount(amount: Column) -> Column:
    """Return whether an amount is usable and positive; never null."""
    return is_usable_amount(amount) & (amount > 0)


def round_to_cents(amount: Column) -> Column:
    """Cast a usable amount to a two-place decimal, rounding half away from zero; otherwise return null."""
    return F.when(is_usable_amount(amount), amount).cast("decimal(18,2)")


def is_iso_currency(currency: Column) -> Column:
    """Return whether a value exactly matches an ISO 4217 code; never null."""
    return F.coalesce(currency.isin(*ISO_CURRENCIES), F.lit(False))
