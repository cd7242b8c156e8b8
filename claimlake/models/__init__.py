"""The analytical tables built from the lake: silver claims, gold KPIs, and their data tests."""
