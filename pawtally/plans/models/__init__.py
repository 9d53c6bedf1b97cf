"""Models trained on the tables. Predictive models are evaluated on a later, held-out period."""
