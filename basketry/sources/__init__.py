"""Readers and writers for till lines, baskets, itemsets, rules and evaluations."""
