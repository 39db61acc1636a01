"""DataFrame operators: counts, histories, filters, bags and evaluation."""
