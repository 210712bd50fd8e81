-- The history read back equals the snapshot table as a multiset.
SELECT id_customer, recency, frequency, monetary, r_score, f_score, m_score, meta_created_at FROM rfm_snapshots
