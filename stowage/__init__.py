"""Spark operators for a storage inventory of photos, disks and RAM modules.

The package reads the inventory's exported tables with declared schemas,
checks their integrity rules, applies logged change calls in order, answers
lookups and computes usage, cost, fit and co-location analytics, all as
DataFrame plans that Spark partitions and optimises.
"""
