"""Rider analytics: rides before and after payments, activity by city, and bonus wallets."""
