"""Purchasing: orders, receipts, invoices, and the cost variances between them."""
