-- One row per historical transaction and numeric feature.
-- uses: joined_history time_split time_bins
SELECT transaction_id, split, time_bin, feature, value
FROM joined_history
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    transaction_amt, dist1, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, d2, d3, d4, d5, d10, d11,
    d15, id_01, id_02, id_05, id_06, id_11, v1, v3, v4, v6, v8, v11, v13, v14, v17, v20, v23, v26, v27, v30, v36,
    v37, v40, v41, v44, v47, v48, v54, v56, v59, v62, v65, v67, v68, v70, v76, v78, v80, v82, v86, v88, v89, v91,
    v96, v98, v99, v104, v284, v285, v286, v291, v294, v297, v303, v305, v307, v309, v310, v320, v281, v283, v289,
    v296, v301, v314
))
JOIN time_split USING (transaction_id)
JOIN time_bins USING (transaction_id)
