"""Travel-expense business logic as DataFrame transformations that do not publish output."""
