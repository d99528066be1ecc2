-- True when the surgery is not offered for the cancer type ('None' always is); NULL surgery gives NULL.
SELECT request_id, received_at, Cancer_Type, Surgery_Type,
       CASE WHEN Surgery_Type IS NULL THEN NULL
            ELSE NOT (CASE WHEN Cancer_Type = 'Breast' THEN Surgery_Type IN ('None', 'Lumpectomy', 'Mastectomy') WHEN Cancer_Type = 'Lung' THEN Surgery_Type IN ('None', 'Lobectomy') WHEN Cancer_Type = 'Colon' THEN Surgery_Type IN ('None', 'Resection') WHEN Cancer_Type = 'Prostate' THEN Surgery_Type IN ('None', 'Prostatectomy') WHEN Cancer_Type = 'Liver' THEN Surgery_Type IN ('None', 'Excision') WHEN Cancer_Type = 'Mouth' THEN Surgery_Type IN ('None', 'Excision') WHEN Cancer_Type = 'Thyroid' THEN Surgery_Type IN ('None', 'Excision', 'Thyroidectomy') ELSE Surgery_Type IN ('None', 'Excision') END) END AS surgery_warning
FROM risk_requests
