"""Domain constants of the NFT pipeline."""

from __future__ import annotations

from dataclasses import dataclass

# Native coin of the chain; balances come in wei (18 decimals).
NATIVE_DECIMALS = 18

# Decimals assumed for every sale amount by the published sales tables,
# whatever the payment token (the project's behaviour).
SALE_DECIMALS = 18

# Payment symbols that are priced at the ETH/USD rate.
ETH_LIKE_SYMBOLS = ("ETH", "WETH")


@dataclass(frozen=True)
class TokenColumn:
    """One token balance column: map key of the lookup, output column, decimals."""

    key: str
    column: str
    decimals: int


# Token balance columns of the structured and published balance tables.
PUBLISHED_TOKENS = (
    TokenColumn("Wrapped_eth", "WETH", 18),
    TokenColumn("Usdc", "USDC", 6),
    TokenColumn("Tether", "Tether", 6),
)

# Token balance columns of the per-collection wallet analysis.
COLLECTION_WALLET_TOKENS = (
    TokenColumn("Wrapped_eth", "Wrapped_ETH", 18),
    TokenColumn("Dai", "DAI", 18),
    TokenColumn("Usdc", "USDC", 6),
    TokenColumn("Tether", "Tether", 6),
)

# Token keys of the exact balance table, in output order.
EXACT_TOKENS = (
    TokenColumn("Wrapped_eth", "WETH", 18),
    TokenColumn("Usdc", "USDC", 6),
    TokenColumn("Tether", "Tether", 6),
    TokenColumn("Dai", "DAI", 18),
)

# Layers of the lake, in pipeline order.
LAYERS = ("Preprocessed", "Processed", "Structured", "Published")
