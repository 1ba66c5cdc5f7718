"""DataFrame -> DataFrame operators for baskets, mining, rules, recommenders and evaluation."""
