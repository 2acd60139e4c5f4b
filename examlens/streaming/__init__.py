"""Maintained fact tables: idempotent batch upserts and the streaming load."""
