"""Link graph operators implemented as DataFrame transformations."""
