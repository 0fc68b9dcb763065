"""Conversions between coin symbols and trading pair names."""

QUOTE_ASSET = "USDT"


def pair_name(symbol: str) -> str:
    """Build a trading pair name by appending the quote asset to a coin symbol."""
    return f"concat({symbol}, '{QUOTE_ASSET}')"


def has_quote_asset(pair: str) -> str:
    """Check whether the pair name ends with the quote asset."""
    return f"endswith({pair}, '{QUOTE_ASSET}')"


def base_symbol(pair: str) -> str:
    """Extract the base symbol by dropping the last ``len(QUOTE_ASSET)`` characters of the pair name."""
    return f"left({pair}, length({pair}) - {len(QUOTE_ASSET)})"
