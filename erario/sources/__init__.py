"""Readers: the table folder, the source catalog and conformed ledger scans."""
