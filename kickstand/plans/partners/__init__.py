"""Franchise partner reporting: daily KPIs, the digest sent to partner chats, and reports built on both."""
